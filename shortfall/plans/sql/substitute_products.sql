WITH drugs AS (
    SELECT din, drug_code, company_name, drug_class, list(DISTINCT ingredient_name ORDER BY ingredient_name) AS recipe,
        din IN (SELECT din FROM short_drugs) AS is_short
    FROM drug_dimension JOIN ingredients USING (drug_code)
    WHERE ingredient_name IS NOT NULL
    GROUP BY din, drug_code, company_name, drug_class
)
SELECT d.din, len(d.recipe)::INT AS ingredient_count, count(other.din) AS substitute_count,
    count(DISTINCT other.company_name) AS substitute_companies,
    arg_min(other.din, other.drug_code) AS first_substitute_din
FROM drugs d
LEFT JOIN drugs other ON other.recipe = d.recipe AND other.drug_class IS NOT DISTINCT FROM d.drug_class
    AND NOT other.is_short
WHERE d.is_short
GROUP BY d.din, d.recipe
