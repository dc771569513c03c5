-- Lines of usable payment files with the six rule flags, reasons and status.
SELECT
    *,
    concat_ws(
        '',
        CASE WHEN invalid_date THEN 'data_pagamento ausente ou invalida| ' END,
        CASE WHEN future_date THEN 'data_pagamento no futuro| ' END,
        CASE WHEN invalid_amount THEN 'valor_pago ausente ou invalido| ' END,
        CASE WHEN negative_amount THEN 'valor_pago negativo| ' END,
        CASE WHEN duplicate THEN 'pagamento duplicado| ' END,
        CASE WHEN odd_cpf THEN 'cpf com formato estranho| ' END
    ) AS motivo_validacao,
    CASE WHEN invalid_date OR future_date OR invalid_amount OR negative_amount OR duplicate OR odd_cpf
        THEN 'pendente' ELSE 'valido' END AS status_validacao
FROM (
    SELECT
        *,
        paid_at IS NULL AS invalid_date,
        coalesce(CAST(paid_at AS DATE) > run_date, false) AS future_date,
        amount IS NULL AS invalid_amount,
        coalesce(amount < 0, false) AS negative_amount,
        linha > min(linha) OVER (PARTITION BY arquivo, cpf_cliente, id_contrato, paid_at) AS duplicate,
        min(linha) OVER (PARTITION BY arquivo, cpf_cliente, id_contrato, paid_at) AS first_linha,
        coalesce(length(regexp_replace(cpf_cliente, '[^0-9]', '', 'g')) <> 11, true) AS odd_cpf
    FROM (
        SELECT
            r.*,
            a.run_date,
            CASE WHEN regexp_full_match(
                    r.data_pagamento,
                    '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
                ) THEN TRY_CAST(r.data_pagamento AS TIMESTAMP) END AS paid_at,
            CASE WHEN regexp_full_match(r.valor_pago, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(r.valor_pago AS DOUBLE) END AS amount
        FROM payment_rows r
        JOIN arquivos a ON r.arquivo = a.arquivo AND a.verdict = 'ok'
    )
)
