SELECT dimension, dimension_value, count(*) AS shortage_count, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM (
    SELECT unnest(['class', 'reason']) AS dimension,
        unnest([atc_description, shortage_reason_label]) AS dimension_value,
        (epoch_us(end_time) - epoch_us(start_time)) / 86400000000 AS days
    FROM spells
)
WHERE dimension_value IS NOT NULL AND days IS NOT NULL
GROUP BY dimension, dimension_value
