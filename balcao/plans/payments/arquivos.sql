-- Structural verdict of every received payment file.
SELECT
    f.arquivo,
    TRY_CAST(nullif(regexp_extract(f.arquivo, '(\d{4}-\d{2}-\d{2})/[^/]*$', 1), '') AS DATE) AS run_date,
    CAST(coalesce(c.n_lines, 0) AS BIGINT) AS n_lines,
    list_filter(
        ['cpf_cliente', 'id_contrato', 'data_pagamento', 'data_vencimento', 'valor_pago'],
        lambda x: NOT list_contains(coalesce(f.colunas, []), x)
    ) AS missing_columns,
    CASE
        WHEN coalesce(c.n_lines, 0) = 0 THEN 'empty'
        WHEN len(list_filter(
            ['cpf_cliente', 'id_contrato', 'data_pagamento', 'data_vencimento', 'valor_pago'],
            lambda x: NOT list_contains(coalesce(f.colunas, []), x)
        )) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS verdict
FROM payment_files f
LEFT JOIN (SELECT arquivo, count(*) AS n_lines FROM payment_rows GROUP BY arquivo) c ON f.arquivo = c.arquivo
