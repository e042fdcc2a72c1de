-- The stored reports, repeats included, and the updates, with their nested cells flattened.
SELECT r.* EXCLUDE (type, shortage_reason),
    CASE WHEN json_type(t.entries, '$.label') = 'VARCHAR' THEN t.entries ->> '$.label' END AS report_type,
    CASE WHEN json_type(s.entries, '$.en_reason') = 'VARCHAR' THEN s.entries ->> '$.en_reason' END
        AS shortage_reason_label
FROM reports r
LEFT JOIN nested_cells t ON t.cell = r.type
LEFT JOIN nested_cells s ON s.cell = r.shortage_reason
UNION ALL BY NAME
SELECT * EXCLUDE (type, shortage_reason), type.label AS report_type, shortage_reason.en_reason AS shortage_reason_label
FROM report_updates
