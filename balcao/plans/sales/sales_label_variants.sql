WITH valores AS (
    SELECT coluna, valor, count(*) AS linhas, sum(CASE WHEN flag_outlier_qtd = 0 THEN CAST(receita AS DECIMAL(28, 10)) END) AS receita
    FROM (
        SELECT 'estado' AS coluna, estado AS valor, flag_outlier_qtd, receita FROM vendas
        UNION ALL SELECT 'cidade', cidade, flag_outlier_qtd, receita FROM vendas
        UNION ALL SELECT 'canal', canal, flag_outlier_qtd, receita FROM vendas
        UNION ALL SELECT 'categoria_produto', categoria_produto, flag_outlier_qtd, receita FROM vendas
        UNION ALL SELECT 'status_entrega', status_entrega, flag_outlier_qtd, receita FROM vendas
    )
    WHERE valor IS NOT NULL
    GROUP BY coluna, valor
),
principais AS (
    SELECT
        *,
        first_value(valor) OVER (
            PARTITION BY coluna, lower(strip_accents(trim(valor, E' \t\r\n'))) ORDER BY linhas DESC, valor
        ) AS valor_principal
    FROM valores
)
SELECT
    coluna,
    valor,
    valor_principal,
    linhas,
    round(CAST(CAST(receita AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS receita
FROM principais
WHERE valor <> valor_principal
