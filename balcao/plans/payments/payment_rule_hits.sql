SELECT arquivo, 'data_pagamento ausente ou invalida' AS motivo, CAST(count_if(invalid_date) AS BIGINT) AS linhas
FROM pagamentos GROUP BY arquivo
UNION ALL
SELECT arquivo, 'data_pagamento no futuro', CAST(count_if(future_date) AS BIGINT) FROM pagamentos GROUP BY arquivo
UNION ALL
SELECT arquivo, 'valor_pago ausente ou invalido', CAST(count_if(invalid_amount) AS BIGINT) FROM pagamentos GROUP BY arquivo
UNION ALL
SELECT arquivo, 'valor_pago negativo', CAST(count_if(negative_amount) AS BIGINT) FROM pagamentos GROUP BY arquivo
UNION ALL
SELECT arquivo, 'pagamento duplicado', CAST(count_if(duplicate) AS BIGINT) FROM pagamentos GROUP BY arquivo
UNION ALL
SELECT arquivo, 'cpf com formato estranho', CAST(count_if(odd_cpf) AS BIGINT) FROM pagamentos GROUP BY arquivo
