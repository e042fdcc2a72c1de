SELECT *, coalesce(json_array_length(document, '$.data'), 0)::BIGINT AS records
FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document FROM report_pages)
WHERE http_status < 400 AND json_type(document) = 'OBJECT'
