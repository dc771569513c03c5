SELECT
    arquivo,
    linha,
    cpf_cliente,
    id_contrato,
    paid_at AS data_pagamento,
    data_vencimento,
    amount AS valor_pago
FROM pagamentos
WHERE status_validacao = 'valido'
