SELECT
    id_cliente,
    CAST(count(DISTINCT id_venda) AS BIGINT) AS pedidos,
    CAST(count(*) AS BIGINT) AS linhas,
    round(CAST(CAST(sum(CAST(receita AS DECIMAL(28, 10))) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS receita,
    min(data) AS primeira_compra,
    max(data) AS ultima_compra
FROM vendas
WHERE flag_outlier_qtd = 0 AND id_cliente IS NOT NULL
GROUP BY id_cliente
