-- One user document per element of each kept page's users array.
SELECT
    page_offset,
    CAST(i AS INTEGER) AS position,
    env.users[i + 1] AS doc
FROM (
    SELECT
        page_offset,
        json_transform(body, '{"users": [{
            "id": "BIGINT", "firstName": "VARCHAR", "lastName": "VARCHAR", "age": "INTEGER",
            "gender": "VARCHAR", "email": "VARCHAR", "phone": "VARCHAR", "username": "VARCHAR",
            "birthDate": "VARCHAR", "university": "VARCHAR",
            "address": {"address": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "stateCode": "VARCHAR",
                        "postalCode": "VARCHAR", "country": "VARCHAR",
                        "coordinates": {"lat": "DOUBLE", "lng": "DOUBLE"}},
            "company": {"department": "VARCHAR", "name": "VARCHAR", "title": "VARCHAR",
                        "address": {"address": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "country": "VARCHAR"}},
            "bank": {"cardExpire": "VARCHAR", "cardNumber": "VARCHAR", "cardType": "VARCHAR", "currency": "VARCHAR"}
        }], "total": "BIGINT"}') AS env
    FROM paginas
) p, unnest(range(coalesce(len(p.env.users), 0))) AS r(i)
