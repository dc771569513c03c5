WITH por_cliente AS (
    SELECT canal, id_cliente, count(DISTINCT id_venda) AS pedidos
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND id_cliente IS NOT NULL
    GROUP BY canal, id_cliente
)
SELECT
    canal,
    CAST(count(*) AS BIGINT) AS clientes,
    CAST(count_if(pedidos >= 2) AS BIGINT) AS recorrentes,
    round(CAST(CAST(CAST(count_if(pedidos >= 2) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE
        AS pct_recorrentes
FROM por_cliente
GROUP BY canal
