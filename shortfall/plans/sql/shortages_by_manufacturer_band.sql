SELECT CASE WHEN coalesce(manufacturer_count, 0) = 0 THEN 'unknown' WHEN manufacturer_count = 1 THEN '1'
            WHEN manufacturer_count <= 4 THEN '2-4' ELSE '5+' END AS band,
    count(*) AS shortage_count, count(DISTINCT din) AS drug_count, count(*) / sum(count(*)) OVER () AS shortage_share
FROM shortages LEFT JOIN drug_dimension USING (din)
GROUP BY band
