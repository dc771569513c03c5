SELECT
    id AS user_id,
    doc.bank.cardExpire AS card_expire,
    doc.bank.cardNumber AS card_number,
    doc.bank.cardType AS card_type,
    doc.bank.currency AS currency
FROM escolhidos
