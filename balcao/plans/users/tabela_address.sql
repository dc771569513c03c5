SELECT
    id AS user_id,
    doc.address.address AS address,
    doc.address.city AS city,
    doc.address.state AS state,
    doc.address.stateCode AS state_code,
    doc.address.postalCode AS postal_code,
    doc.address.country AS country,
    doc.address.coordinates.lat AS lat,
    doc.address.coordinates.lng AS lng
FROM escolhidos
