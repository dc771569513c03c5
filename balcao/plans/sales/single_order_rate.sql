WITH por_cliente AS (
    SELECT id_cliente, count(DISTINCT id_venda) AS pedidos
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND canal IN ('Ecomm mono', 'Ecomm multi') AND id_cliente IS NOT NULL
    GROUP BY id_cliente
)
SELECT
    round(CAST(CAST(CAST(count_if(pedidos = 1) AS DOUBLE) / nullif(count(*), 0) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE
        AS pct_pedido_unico
FROM por_cliente
