SELECT din, drug_code, company_name, class_name AS drug_class, primary_ingredient, manufacturer_count
FROM keyed_products
JOIN primary_ingredients USING (drug_code)
LEFT JOIN manufacturer_counts ON ingredient_name = primary_ingredient
WHERE din IS NOT NULL
QUALIFY drug_code = min(drug_code) OVER (PARTITION BY din)
