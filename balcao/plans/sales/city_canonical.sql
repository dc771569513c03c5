SELECT
    cidade AS cidade_raw,
    CASE cidade
        WHEN 'Belo Horisonte' THEN 'Belo Horizonte'
        WHEN 'BH' THEN 'Belo Horizonte'
        WHEN 'Brasilia' THEN 'Brasília'
        WHEN 'Rio de Janero' THEN 'Rio de Janeiro'
        WHEN 'Rio de Janeiro/RJ' THEN 'Rio de Janeiro'
        WHEN 'SP - São Paulo' THEN 'São Paulo'
        WHEN 'Sao Paolo' THEN 'São Paulo'
        WHEN 'Sâo Paulo' THEN 'São Paulo'
        ELSE cidade
    END AS cidade,
    CAST(count(*) AS BIGINT) AS linhas
FROM sale_records
GROUP BY cidade
