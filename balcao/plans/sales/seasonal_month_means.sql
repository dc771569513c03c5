WITH mensal AS (
    SELECT ano, mes, sum(CAST(receita AS DECIMAL(28, 10))) AS receita
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND ano IN (2024, 2025)
    GROUP BY ano, mes
)
SELECT mes, CAST(count(*) AS INTEGER) AS anos, avg(CAST(receita AS DOUBLE)) AS media
FROM mensal
GROUP BY mes
