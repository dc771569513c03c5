SELECT
    page_offset,
    fetched_at,
    body,
    CAST(json_array_length(json_extract(body, '$.users')) AS INTEGER) AS n_users,
    CAST(json_extract(body, '$.total') AS BIGINT) AS total
FROM paginas
