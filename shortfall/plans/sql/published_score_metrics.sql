SELECT CASE WHEN grouping(atc_description) = 1 THEN 'all' ELSE 'class' END AS scope, atc_description,
    count(*) FILTER (risk_score > 0.5 AND is_positive) AS true_positives,
    count(*) FILTER (risk_score > 0.5 AND NOT is_positive) AS false_positives,
    count(*) FILTER (risk_score <= 0.5 AND is_positive) AS false_negatives,
    count(*) FILTER (risk_score <= 0.5 AND NOT is_positive) AS true_negatives,
    avg((risk_score > 0.5)::INT) FILTER (is_positive) AS recall,
    avg(is_positive::INT) FILTER (risk_score > 0.5) AS precision,
    avg(((risk_score > 0.5) = is_positive)::INT) AS accuracy
FROM score_outcomes
GROUP BY ROLLUP (atc_description)
HAVING atc_description IS NOT NULL OR grouping(atc_description) = 1
