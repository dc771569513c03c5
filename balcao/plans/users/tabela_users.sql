SELECT
    id,
    doc.firstName AS first_name,
    doc.lastName AS last_name,
    doc.age AS age,
    doc.gender AS gender,
    doc.email AS email,
    doc.phone AS phone,
    doc.username AS username,
    doc.birthDate AS birth_date,
    doc.university AS university
FROM escolhidos
