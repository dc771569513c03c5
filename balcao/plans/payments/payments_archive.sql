SELECT
    a.run_date,
    r.arquivo,
    r.linha,
    r.cpf_cliente,
    r.id_contrato,
    r.data_pagamento,
    r.data_vencimento,
    r.valor_pago,
    r.canal_pagamento
FROM payment_rows r
JOIN arquivos a ON r.arquivo = a.arquivo
WHERE isodow(a.run_date) >= 6
