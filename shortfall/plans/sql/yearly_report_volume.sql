SELECT year(start_time)::INT AS start_year, count(*) AS report_count,
    count(*) FILTER (report_type = 'shortage') AS shortage_count,
    count(*) FILTER (report_type = 'discontinuance') AS discontinuation_count, count(*) FILTER (tier_3) AS tier3_count,
    count(DISTINCT din) AS drug_count, count(DISTINCT din) FILTER (start_time = first_start) AS new_drug_count
FROM (SELECT *, min(start_time) OVER (PARTITION BY din) AS first_start FROM distinct_reports)
GROUP BY start_year
