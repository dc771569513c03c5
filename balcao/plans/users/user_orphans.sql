SELECT 'address' AS table_name, user_id FROM tabela_address WHERE user_id NOT IN (SELECT id FROM users_carregados)
UNION ALL
SELECT 'company', user_id FROM tabela_company WHERE user_id NOT IN (SELECT id FROM users_carregados)
UNION ALL
SELECT 'bank', user_id FROM tabela_bank WHERE user_id NOT IN (SELECT id FROM users_carregados)
