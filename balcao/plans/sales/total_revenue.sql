SELECT round(CAST(CAST(sum(CAST(receita AS DECIMAL(28, 10))) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS receita
FROM vendas
WHERE flag_outlier_qtd = 0
