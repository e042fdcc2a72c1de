-- The Mann-Whitney statistic, from the mean ranks of the positives.
SELECT count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives,
    (sum(mean_rank) FILTER (is_positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT is_positive, (rank() OVER (ORDER BY risk_score) + count(*) OVER (ORDER BY risk_score)) / 2 AS mean_rank
    FROM score_outcomes
)
