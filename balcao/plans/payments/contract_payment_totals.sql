SELECT
    id_contrato,
    CAST(count(*) AS BIGINT) AS n_pagamentos,
    round(CAST(CAST(sum(CAST(amount AS DECIMAL(28, 10))) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS valor_total,
    min(paid_at) AS primeiro_pagamento,
    max(paid_at) AS ultimo_pagamento
FROM pagamentos
WHERE status_validacao = 'valido' AND isodow(run_date) <= 5 AND id_contrato IS NOT NULL
GROUP BY id_contrato
