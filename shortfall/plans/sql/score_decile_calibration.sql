SELECT decile, count(*) AS drugs, count(*) FILTER (is_positive) AS positives, avg(risk_score) AS mean_score,
    avg(is_positive::INT) AS observed_rate,
    sum(positives) OVER (ORDER BY decile) / nullif(sum(positives) OVER (), 0) AS cumulative_recall
FROM (
    SELECT *, (10 * (row_number() OVER (ORDER BY risk_score DESC, din) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM score_outcomes
)
GROUP BY decile
