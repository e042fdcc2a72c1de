SELECT id, 'repeated_row' AS rule FROM reports GROUP BY id HAVING count(*) > 1
UNION ALL SELECT id, 'no_din' FROM distinct_reports WHERE din IS NULL
UNION ALL SELECT id, 'unknown_type' FROM distinct_reports
    WHERE report_type IS NULL OR report_type NOT IN ('shortage', 'discontinuance')
UNION ALL SELECT id, 'bad_date' FROM distinct_reports
    WHERE regexp_matches(actual_start_date, '[^ ]') AND actual_start_time IS NULL
        OR regexp_matches(anticipated_start_date, '[^ ]') AND anticipated_start_time IS NULL
        OR regexp_matches(actual_end_date, '[^ ]') AND end_time IS NULL
UNION ALL SELECT id, 'no_start' FROM distinct_reports WHERE start_time IS NULL
UNION ALL SELECT id, 'ends_before_start' FROM distinct_reports WHERE end_time < start_time
