SELECT
    'percentual_usuarios_lideranca_cartao_premium' AS nm_indicador,
    round(CAST(CAST(
        CAST(sum(CASE WHEN b.card_type = 'American Express' AND regexp_matches(c.title, '(?i)(manager|chief)') THEN 1 END) AS DOUBLE)
        * 100 / count(*) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS vlr_indicador
FROM tabela_company c
JOIN tabela_bank b ON c.user_id = b.user_id
