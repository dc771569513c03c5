WITH primeira AS (
    SELECT page_offset, CAST(json_extract(body, '$.total') AS BIGINT) AS total
    FROM paginas
    ORDER BY page_offset
    LIMIT 1
)
SELECT CAST(o AS BIGINT) AS request_offset, CAST(30 AS INTEGER) AS request_limit
FROM primeira, unnest(range(page_offset, page_offset + greatest(coalesce(total, 0), 1), 30)) AS r(o)
