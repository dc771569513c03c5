WITH por_ano AS (
    SELECT canal, ano, sum(CAST(receita AS DECIMAL(28, 10))) AS receita
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND ano IN (2024, 2025) AND canal IS NOT NULL
    GROUP BY canal, ano
)
SELECT
    a.canal,
    round(CAST(CAST(b.receita / nullif(a.receita, 0) - 1 AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS crescimento_anual
FROM por_ano a
JOIN por_ano b ON a.canal = b.canal AND a.ano = 2024 AND b.ano = 2025
ORDER BY crescimento_anual DESC NULLS LAST, a.canal
