SELECT
    arquivo,
    run_date,
    CAST(count_if(status_validacao = 'valido') AS BIGINT) AS validos,
    CAST(count_if(status_validacao = 'pendente') AS BIGINT) AS pendentes,
    CAST(count(*) AS BIGINT) AS total
FROM pagamentos
GROUP BY arquivo, run_date
