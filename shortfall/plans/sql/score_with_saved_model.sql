SELECT din, class_bucket, sum(contribution) AS log_odds, 1 / (1 + exp(least(-sum(contribution), 700))) AS risk_score
FROM model_contributions
GROUP BY din, class_bucket
