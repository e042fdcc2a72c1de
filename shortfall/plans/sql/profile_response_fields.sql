WITH objects AS (
    SELECT 'envelope' AS scope, page_id, document::JSON AS object FROM usable_pages
    UNION ALL
    SELECT 'record', page_id, record FROM page_records WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM objects
)
SELECT scope, field_name, count(*) AS present_count,
    count(*) FILTER (json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) = 'NULL')
        AS null_count,
    (SELECT count(*) FROM objects WHERE objects.scope = fields.scope) - count(*) AS absent_count,
    min(page_id) AS first_page_id
FROM fields
GROUP BY scope, field_name
