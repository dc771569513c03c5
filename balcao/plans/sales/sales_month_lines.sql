SELECT
    CAST(year(CAST(data AS TIMESTAMP)) AS INTEGER) AS ano,
    CAST(month(CAST(data AS TIMESTAMP)) AS INTEGER) AS mes,
    CAST(count(*) AS BIGINT) AS linhas,
    min(CAST(data AS TIMESTAMP)) AS primeira_data,
    max(CAST(data AS TIMESTAMP)) AS ultima_data
FROM sale_records
GROUP BY 1, 2
