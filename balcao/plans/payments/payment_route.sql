SELECT
    run_date,
    CAST(isodow(run_date) AS INTEGER) AS weekday,
    CASE WHEN isodow(run_date) <= 5 THEN 'load' WHEN isodow(run_date) >= 6 THEN 'archive' END AS route
FROM (SELECT DISTINCT run_date FROM arquivos)
