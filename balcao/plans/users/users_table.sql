SELECT * FROM tabela_users
