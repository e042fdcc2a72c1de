SELECT id, din, report_type, shortage_reason_label, start_time,
    CASE WHEN actual_start_time IS NOT NULL THEN 'actual' WHEN start_time IS NOT NULL THEN 'anticipated' END
        AS start_source,
    end_time,
    CASE WHEN start_time < '2024-01-01' THEN 'pre' WHEN start_time >= '2024-01-01' THEN 'post' END AS cutoff_side
FROM distinct_reports
