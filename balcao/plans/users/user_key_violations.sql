WITH por_id AS (
    SELECT
        doc.id AS id,
        count(*) AS docs,
        count_if(doc.firstName IS NULL) AS no_first,
        count_if(doc.lastName IS NULL) AS no_last
    FROM documentos
    GROUP BY doc.id
)
SELECT t.table_name, p.id AS key_value, 'duplicate_key' AS violation, CAST(p.docs AS BIGINT) AS n_rows
FROM por_id p, (VALUES ('users'), ('address'), ('company'), ('bank')) AS t(table_name)
WHERE p.docs > 1
UNION ALL
SELECT 'users', id, 'null_first_name', CAST(no_first AS BIGINT) FROM por_id WHERE no_first > 0
UNION ALL
SELECT 'users', id, 'null_last_name', CAST(no_last AS BIGINT) FROM por_id WHERE no_last > 0
