WITH histories AS (
    SELECT din, count(*) FILTER (report_type = 'shortage') AS prior_shortage_count,
        count(*) FILTER (report_type = 'discontinuance') AS discontinuations, count(*) FILTER (tier_3) AS severe,
        min(manufacturer_count)::DOUBLE AS makers, avg(resolved::INT) AS resolved_rate,
        'class_' || first(atc_description ORDER BY id) AS class_term,
        ((SELECT epoch_us(max(start_time)) FROM winning_versions) - epoch_us(max(start_time))) // 86400000000 AS days
    FROM winning_versions LEFT JOIN drug_dimension USING (din)
    WHERE din IS NOT NULL
    GROUP BY din
), features AS (
    SELECT * REPLACE (
        coalesce(makers, median(makers) OVER ()) AS makers, coalesce(days, median(days) OVER ()) AS days,
        CASE WHEN class_term IN (SELECT term FROM saved_model) THEN class_term ELSE 'class_OTHER' END AS class_term
    )
    FROM histories
), inputs AS (
    SELECT *, coalesce(CASE term
        WHEN 'prior_shortage_count' THEN prior_shortage_count WHEN 'prior_discontinuation_count' THEN discontinuations
        WHEN 'prior_tier3_count' THEN severe WHEN 'manufacturer_count' THEN makers
        WHEN 'days_since_last_shortage' THEN days WHEN 'resolved_rate' THEN resolved_rate WHEN class_term THEN 1
    END, 0) AS input_value
    FROM (SELECT *, unnest((SELECT list(saved_model) FROM saved_model), recursive := true) FROM features)
)
SELECT din, prior_shortage_count, days AS days_since_last_shortage,
    1 / (1 + exp(least(700, -sum(
        coefficient * CASE WHEN term = 'intercept' THEN 1
            ELSE (input_value - mean) / coalesce(nullif(deviation, 0), 1) END
    )))) AS risk_score
FROM inputs
GROUP BY din, prior_shortage_count, days
