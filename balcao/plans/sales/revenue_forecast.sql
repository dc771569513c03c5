WITH mensal AS (
    SELECT ano, mes, sum(CAST(receita AS DECIMAL(28, 10))) AS receita
    FROM vendas
    WHERE flag_outlier_qtd = 0
    GROUP BY ano, mes
),
crescimento AS (
    SELECT
        sum(CASE WHEN ano = 2025 THEN receita END) / nullif(sum(CASE WHEN ano = 2024 THEN receita END), 0) - 1 AS taxa
    FROM mensal
    WHERE ano IN (2024, 2025)
),
media_sazonal AS (
    SELECT mes, avg(CAST(receita AS DOUBLE)) AS media
    FROM mensal
    WHERE ano IN (2024, 2025)
    GROUP BY mes
),
historico AS (
    SELECT CAST(ano AS VARCHAR) || '-' || lpad(CAST(mes AS VARCHAR), 2, '0') AS periodo, CAST(receita AS DOUBLE) AS receita_realizada
    FROM mensal
)
SELECT
    periodo,
    receita_realizada,
    CASE WHEN periodo = (SELECT max(periodo) FROM historico) THEN receita_realizada END AS receita_projetada
FROM historico
UNION ALL
SELECT
    '2026-' || lpad(CAST(mes AS VARCHAR), 2, '0') AS periodo,
    CAST(NULL AS DOUBLE) AS receita_realizada,
    round(CAST(CAST(media * (1 + (SELECT taxa FROM crescimento)) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE
        AS receita_projetada
FROM media_sazonal
WHERE mes IN (7, 8, 9, 10, 11, 12)
ORDER BY periodo
