SELECT
    CAST(sum(CASE WHEN ano = 2024 THEN CAST(receita AS DECIMAL(28, 10)) END) AS DOUBLE) AS receita_2024,
    CAST(sum(CASE WHEN ano = 2025 THEN CAST(receita AS DECIMAL(28, 10)) END) AS DOUBLE) AS receita_2025,
    sum(CASE WHEN ano = 2025 THEN CAST(receita AS DECIMAL(28, 10)) END) / nullif(sum(CASE WHEN ano = 2024 THEN CAST(receita AS DECIMAL(28, 10)) END), 0) - 1 AS crescimento
FROM vendas
WHERE flag_outlier_qtd = 0 AND ano IN (2024, 2025)
