WITH receita_estado AS (
    SELECT estado, sum(CAST(receita AS DECIMAL(28, 10))) AS receita
    FROM vendas
    WHERE flag_outlier_qtd = 0
    GROUP BY estado
)
SELECT
    CAST(row_number() OVER (ORDER BY receita DESC NULLS LAST, estado ASC NULLS LAST) AS INTEGER) AS posicao,
    estado,
    round(CAST(CAST(receita AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS receita
FROM receita_estado
ORDER BY posicao
LIMIT 10
