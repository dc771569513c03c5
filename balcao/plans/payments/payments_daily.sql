SELECT
    arquivo,
    linha,
    cpf_cliente,
    id_contrato,
    paid_at AS data_pagamento,
    data_vencimento,
    amount AS valor_pago,
    canal_pagamento,
    motivo_validacao,
    status_validacao
FROM pagamentos
