SELECT
    ano,
    mes,
    round(CAST(CAST(sum(CAST(receita AS DECIMAL(28, 10))) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS receita,
    CAST(count(*) AS BIGINT) AS linhas,
    CAST(count(DISTINCT id_venda) AS BIGINT) AS pedidos
FROM vendas
WHERE flag_outlier_qtd = 0
GROUP BY ano, mes
