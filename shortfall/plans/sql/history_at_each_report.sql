SELECT id, din, start_time,
    count(*) FILTER (report_type = 'shortage') OVER earlier AS prior_shortage_count,
    count(*) FILTER (report_type = 'discontinuance') OVER earlier AS prior_discontinuation_count,
    count(*) FILTER (tier_3) OVER earlier AS prior_tier3_count,
    (epoch_us(start_time) - epoch_us(max(start_time) OVER earlier)) // 86400000000 AS days_since_previous
FROM distinct_reports
WHERE din IS NOT NULL AND start_time IS NOT NULL
WINDOW earlier AS (PARTITION BY din ORDER BY epoch_us(start_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
