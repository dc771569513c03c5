SELECT * FROM tabela_company
