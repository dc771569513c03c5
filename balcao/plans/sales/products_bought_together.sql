WITH itens AS (
    SELECT DISTINCT id_venda, produto
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND produto IS NOT NULL AND id_venda IS NOT NULL
),
por_produto AS (
    SELECT produto, count(*) AS pedidos FROM itens GROUP BY produto
),
pares AS (
    SELECT a.produto AS produto_a, b.produto AS produto_b, count(*) AS pedidos_juntos
    FROM itens a
    JOIN itens b ON a.id_venda = b.id_venda AND a.produto < b.produto
    GROUP BY 1, 2
)
SELECT
    produto_a,
    produto_b,
    pedidos_juntos,
    pa.pedidos AS pedidos_a,
    pb.pedidos AS pedidos_b,
    CAST(pedidos_juntos AS DOUBLE) * (SELECT count(DISTINCT id_venda) FROM itens) / (CAST(pa.pedidos AS DOUBLE) * pb.pedidos) AS lift
FROM pares
JOIN por_produto pa ON pa.produto = produto_a
JOIN por_produto pb ON pb.produto = produto_b
