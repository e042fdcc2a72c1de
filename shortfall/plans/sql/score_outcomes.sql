SELECT *, EXISTS (SELECT 1 FROM report_rows r WHERE r.din = s.din AND start_time >= '2024-01-01') AS is_positive
FROM scored_drugs s
