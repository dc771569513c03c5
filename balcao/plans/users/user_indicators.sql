SELECT
    'percentual_usuarios_lideranca_cartao_premium' AS nm_indicador,
    round(CAST(CAST(
        CAST(sum(CASE WHEN b.card_type = 'American Express' AND regexp_matches(c.title, '(?i)(manager|chief)') THEN 1 END) AS DOUBLE)
        * 100 / count(*) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS vlr_indicador
FROM tabela_company c
JOIN tabela_bank b ON c.user_id = b.user_id
UNION ALL
SELECT
    'idade_media_usuarios_lideranca',
    round(CAST(CAST(avg(u.age) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE
FROM users_carregados u
JOIN tabela_company c ON u.id = c.user_id
WHERE regexp_matches(c.title, '(?i)(manager|chief)')
UNION ALL
SELECT
    'percentual_usuarios_mesmo_cidade_empresa',
    round(CAST(CAST(
        CAST(sum(CASE WHEN a.city = c.city THEN 1 END) AS DOUBLE) * 100 / count(*) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE
FROM tabela_address a
JOIN tabela_company c ON a.user_id = c.user_id
UNION ALL
SELECT
    'percentual_usuarios_jovens_cartao_premium',
    round(CAST(CAST(
        CAST(sum(CASE WHEN u.age < 35 AND b.card_type = 'American Express' THEN 1 END) AS DOUBLE) * 100 / count(*)
        AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE
FROM users_carregados u
JOIN tabela_bank b ON u.id = b.user_id
