SELECT midnight::DATE AS calendar_date, count(id) AS open_reports, count(DISTINCT din) AS drugs_in_shortage,
    count(DISTINCT din) FILTER (tier_3) AS tier3_drugs
FROM (
    SELECT unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY)) AS midnight FROM spells
)
LEFT JOIN spells ON start_time <= midnight AND coalesce(end_time, 'infinity') > midnight
GROUP BY midnight
