WITH receita_estado AS (
    SELECT estado, sum(CAST(receita AS DECIMAL(28, 10))) AS receita
    FROM vendas
    WHERE flag_outlier_qtd = 0
    GROUP BY estado
    ORDER BY receita DESC NULLS LAST, estado ASC NULLS LAST
    LIMIT 10
),
meta_estado AS (
    SELECT estado, sum(CAST(meta_faturamento_mensal AS DECIMAL(28, 10))) AS meta
    FROM metas
    GROUP BY estado
)
SELECT
    r.estado,
    round(CAST(CAST(r.receita AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS receita,
    round(CAST(CAST(m.meta AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS meta,
    round(CAST(CAST(r.receita / nullif(m.meta, 0) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS pct_atingimento,
    round(CAST(CAST(m.meta - r.receita AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS gap_absoluto
FROM receita_estado r
JOIN meta_estado m ON r.estado = m.estado
ORDER BY pct_atingimento DESC NULLS LAST, r.estado ASC NULLS LAST
