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
),
atingimento AS (
    SELECT
        r.ano,
        r.mes,
        round(CAST(CAST(r.receita / nullif(m.meta, 0) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS pct
    FROM receita_mes r
    JOIN meta_mes m ON r.ano = m.ano AND r.mes = m.mes
)
SELECT CAST(ano AS VARCHAR) || '-' || CAST(mes AS VARCHAR) AS periodo, pct AS atingimento
FROM atingimento
ORDER BY pct DESC NULLS LAST, ano, mes
LIMIT 1
