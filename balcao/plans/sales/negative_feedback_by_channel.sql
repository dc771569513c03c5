SELECT
    canal,
    CAST(count(*) AS BIGINT) AS com_feedback,
    CAST(count_if(feedback_cliente IN ('Suporte não responde.', 'A entrega atrasou muito.', 'O produto veio quebrado.')) AS BIGINT)
        AS negativos,
    round(CAST(CAST(
        CAST(count_if(feedback_cliente IN ('Suporte não responde.', 'A entrega atrasou muito.', 'O produto veio quebrado.')) AS DOUBLE)
        / count(*) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS pct_negativo
FROM vendas
WHERE flag_outlier_qtd = 0 AND feedback_cliente IS NOT NULL
GROUP BY canal
