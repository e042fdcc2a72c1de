SELECT filter_id, count(din) AS drugs_shown, avg(risk_percent) AS average_risk,
    coalesce(printf('%.1f%%', round_even(sum(risk_tenths) / count(din), 0) / 10), '—') AS average_text,
    count(*) FILTER (risk_percent > 70) AS high_risk
FROM dashboard_filters LEFT JOIN shown_drugs USING (filter_id)
GROUP BY filter_id
