SELECT * FROM tabela_address
