WITH validos AS (
    SELECT p.run_date, p.arquivo, p.linha, p.amount, p.cpf_cliente, p.id_contrato, p.paid_at, f.recebido_em
    FROM pagamentos p
    JOIN payment_files f ON p.arquivo = f.arquivo
    WHERE status_validacao = 'valido' AND isodow(run_date) <= 5
),
primeiros AS (
    SELECT
        *,
        first_value(arquivo) OVER chegada AS first_arquivo,
        first_value(linha) OVER chegada AS first_linha,
        first_value(amount) OVER chegada AS first_valor_pago
    FROM validos
    WINDOW chegada AS (PARTITION BY cpf_cliente, id_contrato, paid_at ORDER BY recebido_em, arquivo, linha)
)
SELECT run_date, arquivo, linha, amount AS valor_pago, first_arquivo, first_linha, first_valor_pago
FROM primeiros
WHERE arquivo <> first_arquivo
