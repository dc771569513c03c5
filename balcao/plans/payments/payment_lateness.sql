WITH validos AS (
    SELECT
        run_date,
        amount,
        date_diff(
            'day',
            CASE WHEN regexp_full_match(data_vencimento, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN CAST(TRY_CAST(data_vencimento AS TIMESTAMP) AS DATE) END,
            CAST(paid_at AS DATE)
        ) AS dias
    FROM pagamentos
    WHERE status_validacao = 'valido' AND isodow(run_date) <= 5
)
SELECT
    run_date,
    CASE
        WHEN dias IS NULL THEN 'sem_vencimento'
        WHEN dias <= 0 THEN 'em_dia'
        WHEN dias <= 7 THEN '1_a_7_dias'
        WHEN dias <= 30 THEN '8_a_30_dias'
        ELSE 'mais_de_30_dias'
    END AS faixa_atraso,
    CAST(count(*) AS BIGINT) AS linhas,
    round(CAST(CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS valor_total,
    round(CAST(CAST(avg(dias) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS media_dias_atraso
FROM validos
GROUP BY 1, 2
