SELECT atc_description, row_number() OVER (PARTITION BY atc_description ORDER BY risk_score DESC, din)::INT AS position,
    din, brand_name, risk_percent
FROM scored_drugs
WHERE atc_description IS NOT NULL
QUALIFY position <= 15
