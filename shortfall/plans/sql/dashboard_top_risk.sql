SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY risk_score DESC, din)::INT AS position,
    din, brand_name, risk_percent
FROM shown_drugs
QUALIFY position <= 15
