WITH lengths AS (
    SELECT tier_3 IS TRUE AS severe, end_time,
        (epoch_us(coalesce(end_time, max(greatest(start_time, end_time)) OVER ())) - epoch_us(start_time))
            // 86400000000 AS elapsed_days
    FROM spells
), steps AS (
    SELECT severe, elapsed_days, sum(count(*)) OVER (PARTITION BY severe ORDER BY elapsed_days DESC)::BIGINT AS at_risk,
        count(end_time) AS ended
    FROM lengths
    GROUP BY severe, elapsed_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY severe ORDER BY elapsed_days) AS still_short
FROM steps
WHERE ended > 0
