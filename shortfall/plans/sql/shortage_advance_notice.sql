SELECT start_year, severe, count(*) AS shortage_count, count(days) AS dated_count,
    count(*) FILTER (days > 0) AS warned_count, warned_count / nullif(dated_count, 0) AS warned_share,
    median(days) AS median_notice_days
FROM (
    SELECT year(start_time)::INT AS start_year, tier_3 IS TRUE AS severe,
        (epoch_us(start_time) - epoch_us(filed_at)) / 86400000000 AS days
    FROM shortages LEFT JOIN report_filings USING (id)
    WHERE start_time IS NOT NULL
)
GROUP BY start_year, severe
