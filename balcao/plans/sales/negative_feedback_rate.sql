SELECT
    status_entrega,
    CAST(count(*) AS BIGINT) AS pedidos,
    CAST(count_if(feedback_cliente IN ('Suporte não responde.', 'A entrega atrasou muito.', 'O produto veio quebrado.')) AS BIGINT)
        AS feedbacks_negativos,
    round(CAST(CAST(
        CAST(count_if(feedback_cliente IN ('Suporte não responde.', 'A entrega atrasou muito.', 'O produto veio quebrado.')) AS DOUBLE)
        / count(*) AS VARCHAR) AS DECIMAL(38, 12)), 4)::DOUBLE AS pct_feedback_negativo
FROM vendas
WHERE flag_outlier_qtd = 0 AND canal IN ('Ecomm mono', 'Ecomm multi') AND status_entrega IS NOT NULL
GROUP BY status_entrega
