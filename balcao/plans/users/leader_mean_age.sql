SELECT
    'idade_media_usuarios_lideranca' AS nm_indicador,
    round(CAST(CAST(avg(u.age) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS vlr_indicador
FROM users_carregados u
JOIN tabela_company c ON u.id = c.user_id
WHERE regexp_matches(c.title, '(?i)(manager|chief)')
