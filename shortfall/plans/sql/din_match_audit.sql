SELECT CASE WHEN din IS NULL THEN 'no_din'
            WHEN raw_din IN (SELECT drug_identification_number FROM products) THEN 'same_text'
            WHEN din IN (SELECT din FROM keyed_products) THEN 'after_normalizing'
            ELSE 'not_in_catalog' END AS outcome,
    count(*) AS report_count, count(DISTINCT din) AS drug_count, count(*) / sum(count(*)) OVER () AS report_share
FROM distinct_reports
GROUP BY outcome
