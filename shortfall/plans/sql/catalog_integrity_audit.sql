SELECT drug_code, 'shadowed_din' AS issue, min(drug_code) OVER (PARTITION BY din) AS kept_drug_code
    FROM keyed_products WHERE din IS NOT NULL QUALIFY kept_drug_code < drug_code
UNION SELECT drug_code, 'no_din', NULL FROM keyed_products WHERE din IS NULL
UNION SELECT drug_code, 'no_company', NULL FROM products WHERE company_name IS NULL
UNION SELECT drug_code, 'no_ingredient', NULL FROM primary_ingredients WHERE primary_ingredient IS NULL
UNION SELECT drug_code, 'repeated_ingredient', NULL FROM products JOIN ingredients USING (drug_code)
    GROUP BY drug_code, ingredient_name HAVING count(ingredient_name) > 1
UNION SELECT drug_code, 'orphan_ingredient', NULL FROM ingredients ANTI JOIN products USING (drug_code)
    WHERE drug_code IS NOT NULL
