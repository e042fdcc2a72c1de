SELECT min_risk::INT AS min_risk, count(din) AS flagged, count(*) FILTER (is_positive) AS true_positives,
    avg(is_positive::INT) AS precision,
    true_positives / (SELECT nullif(count(*), 0) FROM score_outcomes WHERE is_positive) AS recall,
    (flagged - true_positives) / (SELECT nullif(count(*), 0) FROM score_outcomes WHERE NOT is_positive)
        AS false_positive_rate
FROM range(101) settings(min_risk) LEFT JOIN score_outcomes ON risk_percent >= min_risk
GROUP BY min_risk
