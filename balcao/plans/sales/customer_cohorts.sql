WITH meses_cliente AS (
    SELECT DISTINCT id_cliente, CAST(date_trunc('month', data) AS DATE) AS mes
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND id_cliente IS NOT NULL
),
inicio AS (
    SELECT id_cliente, min(mes) AS coorte FROM meses_cliente GROUP BY id_cliente
),
tamanhos AS (
    SELECT coorte, count(*) AS tamanho FROM inicio GROUP BY coorte
)
SELECT
    coorte,
    CAST(date_diff('month', coorte, mes) AS INTEGER) AS meses,
    count(*) AS clientes,
    any_value(tamanho) AS tamanho,
    round(CAST(CAST(CAST(count(*) AS DOUBLE) / any_value(tamanho) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS retencao
FROM meses_cliente
JOIN inicio USING (id_cliente)
JOIN tamanhos USING (coorte)
GROUP BY coorte, mes
