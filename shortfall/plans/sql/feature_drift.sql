WITH gaps AS (
    SELECT *, abs(
        count(*) FILTER (side = 'train') OVER up_to / nullif(count(*) FILTER (side = 'train') OVER whole, 0)
        - count(*) FILTER (side = 'current') OVER up_to / nullif(count(*) FILTER (side = 'current') OVER whole, 0)
    ) AS gap
    FROM numeric_inputs
    WINDOW whole AS (PARTITION BY term), up_to AS (PARTITION BY term ORDER BY raw_value)
)
SELECT term AS feature,
    avg(raw_value) FILTER (side = 'train') AS train_mean, avg(raw_value) FILTER (side = 'current') AS current_mean,
    stddev_pop(raw_value) FILTER (side = 'train') AS train_deviation,
    stddev_pop(raw_value) FILTER (side = 'current') AS current_deviation, max(gap) AS ks_distance
FROM gaps
GROUP BY term
