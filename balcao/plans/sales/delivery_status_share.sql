WITH linhas AS (
    SELECT status_entrega, CAST(count(*) AS BIGINT) AS pedidos
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND canal IN ('Ecomm mono', 'Ecomm multi') AND status_entrega IS NOT NULL
    GROUP BY status_entrega
)
SELECT
    status_entrega,
    pedidos,
    round(CAST(CAST(CAST(pedidos AS DOUBLE) / (SELECT sum(pedidos) FROM linhas) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE
        AS pct_do_total
FROM linhas
