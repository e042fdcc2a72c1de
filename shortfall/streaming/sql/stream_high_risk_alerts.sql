SELECT DISTINCT id, din, brand_name, risk_percent
FROM typed_versions JOIN scored_drugs USING (din)
WHERE update_id IS NOT NULL AND report_type = 'shortage' AND resolved IS NOT TRUE AND avoided IS NOT TRUE
    AND risk_percent > 70
