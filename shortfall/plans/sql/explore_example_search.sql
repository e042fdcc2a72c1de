SELECT row_number() OVER (ORDER BY risk_score DESC, din) AS position, din, brand_name AS drug,
    atc_description AS therapeutic_class, prior_shortage_count AS past_shortages,
    CASE WHEN NOT isnan(manufacturer_count) THEN manufacturer_count END AS manufacturers,
    CASE WHEN NOT isnan(days_since_last_shortage) THEN days_since_last_shortage END AS days_since_last_shortage,
    risk_percent
FROM scored_drugs
WHERE regexp_matches(brand_name, 'éth|forte', 'i') AND risk_percent >= 30
