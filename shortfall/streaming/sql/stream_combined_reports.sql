SELECT id, update_id, din, report_type, status, start_time, resolved, tier_3,
    primary_ingredient, manufacturer_count, drug_class
FROM winning_updates LEFT JOIN drug_dimension USING (din)
