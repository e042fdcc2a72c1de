WITH started AS (
    SELECT id, din, primary_ingredient, epoch_us(start_time) AS moment
    FROM shortages JOIN drug_dimension USING (din)
    WHERE primary_ingredient IS NOT NULL AND start_time IS NOT NULL
)
SELECT s.id, s.din, s.primary_ingredient, count(other.id) AS forerunner_count,
    (s.moment - max(other.moment)) // 86400000000 AS days_since_forerunner
FROM started s
LEFT JOIN started other ON other.primary_ingredient = s.primary_ingredient AND other.din != s.din
    AND other.moment < s.moment AND other.moment >= s.moment - 90 * 86400000000
GROUP BY s.id, s.din, s.primary_ingredient, s.moment
