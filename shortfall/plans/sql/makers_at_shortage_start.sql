SELECT id, din, primary_ingredient, start_time,
    max(t.manufacturer_count) FILTER ((valid_from > start_time OR valid_to <= start_time) IS NOT TRUE)
        AS makers_at_start,
    max(t.manufacturer_count) FILTER (
        (valid_from > start_time - INTERVAL 365 DAY OR valid_to <= start_time - INTERVAL 365 DAY) IS NOT TRUE
    ) AS makers_before
FROM shortages
JOIN drug_dimension USING (din)
JOIN ingredient_supply_timeline t ON ingredient_name = primary_ingredient
WHERE start_time IS NOT NULL
GROUP BY id, din, primary_ingredient, start_time
