SELECT
    canal,
    CAST(count(*) AS BIGINT) AS linhas,
    CAST(count_if(quantidade >= 100) AS BIGINT) AS outliers,
    CAST(coalesce(sum(CASE WHEN quantidade >= 100 THEN quantidade END), 0) AS BIGINT) AS qtd_outliers
FROM sale_records
GROUP BY canal
