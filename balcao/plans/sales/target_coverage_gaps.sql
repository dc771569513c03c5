WITH lado_vendas AS (
    SELECT DISTINCT estado, ano, mes FROM vendas WHERE flag_outlier_qtd = 0 AND estado IS NOT NULL
),
lado_metas AS (
    SELECT DISTINCT estado, ano, mes FROM metas
)
SELECT v.estado, v.ano, v.mes, 'sem_meta' AS lado
FROM lado_vendas v
WHERE NOT EXISTS (SELECT 1 FROM lado_metas m WHERE m.estado = v.estado AND m.ano = v.ano AND m.mes = v.mes)
UNION ALL
SELECT m.estado, m.ano, m.mes, 'sem_vendas' AS lado
FROM lado_metas m
WHERE NOT EXISTS (SELECT 1 FROM lado_vendas v WHERE m.estado = v.estado AND m.ano = v.ano AND m.mes = v.mes)
