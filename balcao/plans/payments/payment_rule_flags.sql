SELECT arquivo, linha, run_date, invalid_date, future_date, invalid_amount, negative_amount, duplicate, odd_cpf
FROM pagamentos
