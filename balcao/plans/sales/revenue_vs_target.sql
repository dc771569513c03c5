WITH receita_mes AS (
    SELECT ano, mes, sum(CAST(receita AS DECIMAL(28, 10))) AS receita
    FROM vendas
    WHERE flag_outlier_qtd = 0
    GROUP BY ano, mes
),
meta_mes AS (
    SELECT ano, mes, sum(CAST(meta_faturamento_mensal AS DECIMAL(28, 10))) AS meta
    FROM metas
    GROUP BY ano, mes
)
SELECT
    CAST(r.ano AS VARCHAR) || '-' || lpad(CAST(r.mes AS VARCHAR), 2, '0') AS ano_mes,
    round(CAST(CAST(r.receita AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS receita,
    round(CAST(CAST(m.meta AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS meta,
    round(CAST(CAST(r.receita / nullif(m.meta, 0) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS pct_atingimento
FROM receita_mes r
JOIN meta_mes m ON r.ano = m.ano AND r.mes = m.mes
ORDER BY ano_mes
