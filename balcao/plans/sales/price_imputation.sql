SELECT
    produto,
    CASE WHEN produto IS NOT NULL THEN avg(valor_unitario) END AS preco_medio,
    CAST(count_if(valor_unitario IS NULL) AS BIGINT) AS linhas_sem_preco,
    CAST(CASE WHEN produto IS NOT NULL AND avg(valor_unitario) IS NOT NULL THEN count_if(valor_unitario IS NULL) ELSE 0 END AS BIGINT)
        AS linhas_imputadas
FROM sale_records
GROUP BY produto
