SELECT * FROM tabela_bank
