SELECT
    'percentual_usuarios_jovens_cartao_premium' AS nm_indicador,
    round(CAST(CAST(
        CAST(sum(CASE WHEN u.age < 35 AND b.card_type = 'American Express' THEN 1 END) AS DOUBLE) * 100 / count(*)
        AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS vlr_indicador
FROM users_carregados u
JOIN tabela_bank b ON u.id = b.user_id
