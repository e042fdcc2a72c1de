SELECT ingredient_name, count(DISTINCT p.drug_code) AS product_count, count(DISTINCT company_name) AS manufacturer_count
FROM ingredients i LEFT JOIN products p ON p.drug_code = i.drug_code
WHERE ingredient_name IS NOT NULL
GROUP BY ingredient_name
