WITH linhas AS (
    SELECT estado, status_entrega, CAST(count(*) AS BIGINT) AS pedidos
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND canal IN ('Ecomm mono', 'Ecomm multi') AND status_entrega IS NOT NULL
    GROUP BY estado, status_entrega
)
SELECT
    estado,
    status_entrega,
    pedidos,
    round(CAST(CAST(CAST(pedidos AS DOUBLE) / sum(pedidos) OVER (PARTITION BY estado) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE
        AS pct_do_estado
FROM linhas
