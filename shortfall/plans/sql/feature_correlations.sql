WITH cells AS (
    SELECT din, term, position, raw_value FROM numeric_inputs WHERE side = 'train'
    UNION ALL SELECT din, 'label', 7, label FROM training_set
)
SELECT a.term AS feature_a, b.term AS feature_b,
    CASE WHEN count(DISTINCT a.raw_value) > 1 AND count(DISTINCT b.raw_value) > 1
         THEN corr(a.raw_value, b.raw_value) END AS correlation
FROM cells a JOIN cells b ON a.din = b.din AND a.position < b.position
GROUP BY a.term, b.term
