SELECT din, count(*) AS report_count, count(*) FILTER (report_type = 'shortage') AS prior_shortage_count,
    count(*) FILTER (report_type = 'discontinuance') AS prior_discontinuation_count,
    count(*) FILTER (tier_3) AS prior_tier3_count, coalesce(avg(resolved::INT), 0) AS resolved_rate,
    max(start_time) AS most_recent_date
FROM winning_updates
WHERE din IS NOT NULL
GROUP BY din
