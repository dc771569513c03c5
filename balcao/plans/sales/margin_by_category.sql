WITH grupo AS (
    SELECT categoria_produto, sum(CAST(receita AS DECIMAL(28, 10))) AS receita, sum(CAST(margem AS DECIMAL(28, 10))) AS margem
    FROM vendas
    WHERE flag_outlier_qtd = 0
    GROUP BY categoria_produto
)
SELECT
    categoria_produto,
    round(CAST(CAST(receita AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS receita,
    round(CAST(CAST(margem AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS margem,
    round(CAST(CAST(margem / nullif(receita, 0) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS pct_margem,
    round(CAST(CAST(receita / nullif((SELECT sum(CAST(receita AS DECIMAL(28, 10))) FROM grupo), 0) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE
        AS pct_receita_total
FROM grupo
ORDER BY receita DESC NULLS LAST, categoria_produto ASC NULLS LAST
