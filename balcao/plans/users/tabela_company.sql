SELECT
    id AS user_id,
    doc.company.department AS department,
    doc.company.name AS name,
    doc.company.title AS title,
    doc.company.address.city AS city,
    doc.company.address.state AS state,
    doc.company.address.country AS country
FROM escolhidos
