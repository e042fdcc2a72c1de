SELECT company_name, count(*) AS shortage_count, count(DISTINCT din) AS drug_count,
    count(*) FILTER (tier_3) AS tier3_count, avg(resolved::INT) AS resolved_rate,
    (
        SELECT shortage_reason_label FROM shortages own
        WHERE own.company_name = s.company_name AND shortage_reason_label IS NOT NULL
        GROUP BY shortage_reason_label ORDER BY count(*) DESC, shortage_reason_label LIMIT 1
    ) AS top_reason,
    (SELECT count(*) FROM products p WHERE p.company_name = s.company_name) AS catalog_products
FROM shortages s
WHERE company_name IS NOT NULL
GROUP BY company_name
