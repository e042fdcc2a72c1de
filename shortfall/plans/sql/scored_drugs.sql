-- The published drugs that have a score, with the percentage that users see.
SELECT *, round_even(risk_score * 100 * 10, 0) AS risk_tenths, risk_tenths / 10 AS risk_percent
FROM published_scores
WHERE NOT isnan(risk_score)
