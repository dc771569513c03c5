WITH mensal AS (
    SELECT estado, ano, mes, sum(CAST(receita AS DECIMAL(28, 10))) AS receita
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND estado IS NOT NULL
    GROUP BY estado, ano, mes
),
crescimento AS (
    SELECT
        estado,
        sum(CASE WHEN ano = 2025 THEN receita END) / nullif(sum(CASE WHEN ano = 2024 THEN receita END), 0) - 1 AS taxa
    FROM mensal
    WHERE ano IN (2024, 2025)
    GROUP BY estado
),
media_sazonal AS (
    SELECT estado, mes, avg(CAST(receita AS DOUBLE)) AS media
    FROM mensal
    WHERE ano IN (2024, 2025)
    GROUP BY estado, mes
)
SELECT
    s.estado,
    '2026-' || lpad(CAST(s.mes AS VARCHAR), 2, '0') AS periodo,
    round(CAST(CAST(s.media * (1 + c.taxa) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS receita_projetada
FROM media_sazonal s
LEFT JOIN crescimento c ON s.estado = c.estado
WHERE s.mes IN (7, 8, 9, 10, 11, 12)
