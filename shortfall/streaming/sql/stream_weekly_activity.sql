SELECT date_trunc('week', updated_at)::DATE AS week_start, atc_description, count(DISTINCT update_id) AS deliveries,
    count(DISTINCT update_id) FILTER (report_type = 'shortage') AS shortage_deliveries,
    count(DISTINCT update_id) FILTER (tier_3) AS tier3_deliveries,
    count(DISTINCT update_id) FILTER (received_at > updated_at + INTERVAL 168 HOUR) AS late_deliveries
FROM typed_versions
WHERE update_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY week_start, atc_description
