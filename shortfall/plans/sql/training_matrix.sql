WITH buckets AS (
    SELECT class_bucket AS bucket, (6 + row_number() OVER (ORDER BY class_bucket))::INT AS position
    FROM training_set GROUP BY class_bucket
), inputs AS (
    SELECT din, term, position, raw_value FROM numeric_inputs WHERE side = 'train'
    UNION ALL
    SELECT din, 'class_' || b.bucket, b.position, (class_bucket = b.bucket)::INT
    FROM (SELECT din, class_bucket, unnest((SELECT list(buckets) FROM buckets)) AS b FROM training_set)
), weights AS (
    SELECT din, label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS weight FROM training_set
)
SELECT din, term, position, raw_value,
    CASE WHEN min(raw_value) OVER per_term = max(raw_value) OVER per_term THEN 0
         ELSE (raw_value - avg(raw_value) OVER per_term) / stddev_pop(raw_value) OVER per_term END AS scaled_value,
    label, weight
FROM inputs JOIN weights USING (din)
WINDOW per_term AS (PARTITION BY term)
