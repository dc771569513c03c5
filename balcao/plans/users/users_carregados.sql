SELECT * FROM tabela_users WHERE id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
