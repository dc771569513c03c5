WITH por_ano AS (
    SELECT categoria_produto, ano, sum(CAST(receita AS DECIMAL(28, 10))) AS receita
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND ano IN (2024, 2025) AND categoria_produto IS NOT NULL
    GROUP BY categoria_produto, ano
)
SELECT
    a.categoria_produto,
    round(CAST(CAST(b.receita / nullif(a.receita, 0) - 1 AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS crescimento_anual
FROM por_ano a
JOIN por_ano b ON a.categoria_produto = b.categoria_produto AND a.ano = 2024 AND b.ano = 2025
ORDER BY crescimento_anual DESC NULLS LAST, a.categoria_produto
