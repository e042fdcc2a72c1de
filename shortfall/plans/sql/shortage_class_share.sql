SELECT atc_description, count(*) AS shortage_count, count(DISTINCT din) AS drug_count,
    count(*) / sum(count(*)) OVER () AS shortage_share
FROM shortages
WHERE atc_description IS NOT NULL
GROUP BY atc_description
