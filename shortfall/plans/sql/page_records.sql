SELECT page_id, pull_id, unnest(range(records))::INT AS position, unnest(json_extract(document, '$.data[*]')) AS record
FROM usable_pages
