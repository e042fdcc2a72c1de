SELECT din, old_score, new_score, new_score - old_score AS score_change,
    CASE WHEN was_high IS NULL THEN 'new' WHEN is_high IS NULL THEN 'dropped' WHEN is_high > was_high THEN 'became_high'
         WHEN is_high < was_high THEN 'left_high' ELSE 'steady' END AS movement
FROM (
    SELECT din, s.risk_score AS old_score, coalesce(risk_percent > 70, false) AS was_high
    FROM published_scores LEFT JOIN scored_drugs s USING (din)
)
FULL JOIN (
    SELECT din, risk_score AS new_score, round_even(risk_score * 100 * 10, 0) > 700 AS is_high
    FROM score_with_saved_model
) USING (din)
