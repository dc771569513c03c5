-- The latest fetch of each page offset.
SELECT page_offset, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
FROM user_pages
GROUP BY page_offset
