WITH por_ano AS (
    SELECT estado, ano, sum(CAST(receita AS DECIMAL(28, 10))) AS receita
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND ano IN (2024, 2025) AND estado IS NOT NULL
    GROUP BY estado, ano
)
SELECT
    a.estado,
    round(CAST(CAST(b.receita / nullif(a.receita, 0) - 1 AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS crescimento_anual
FROM por_ano a
JOIN por_ano b ON a.estado = b.estado AND a.ano = 2024 AND b.ano = 2025
ORDER BY crescimento_anual DESC NULLS LAST, a.estado
