SELECT * FROM users_carregados
