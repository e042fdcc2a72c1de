SELECT ingredient_name, count(DISTINCT drug_code) AS product_count,
    count(DISTINCT drug_code) FILTER (s.din IS NOT NULL) AS short_products,
    count(DISTINCT company_name) AS manufacturer_count,
    count(DISTINCT company_name) FILTER (s.din IS NULL) AS available_manufacturers
FROM ingredients JOIN keyed_products p USING (drug_code) LEFT JOIN short_drugs s ON s.din = p.din
WHERE ingredient_name IS NOT NULL
GROUP BY ingredient_name
HAVING short_products > 0
