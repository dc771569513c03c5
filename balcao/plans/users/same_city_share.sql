SELECT
    'percentual_usuarios_mesmo_cidade_empresa' AS nm_indicador,
    round(CAST(CAST(
        CAST(sum(CASE WHEN a.city = c.city THEN 1 END) AS DOUBLE) * 100 / count(*) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE
        AS vlr_indicador
FROM tabela_address a
JOIN tabela_company c ON a.user_id = c.user_id
