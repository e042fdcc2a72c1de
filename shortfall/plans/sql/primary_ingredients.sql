SELECT p.drug_code, brand_name, first(ingredient_name ORDER BY i.seq) AS primary_ingredient
FROM products p LEFT JOIN ingredients i ON i.drug_code = p.drug_code AND ingredient_name IS NOT NULL
GROUP BY p.drug_code, brand_name
