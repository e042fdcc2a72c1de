SELECT id, r.din, en_drug_brand_name, r.company_name, atc_number, atc_description, report_type, status,
    shortage_reason_label, anticipated_start_date, actual_start_date, actual_end_date, resolved, avoided, tier_3,
    primary_ingredient, manufacturer_count, drug_class
FROM report_rows r LEFT JOIN drug_dimension d ON d.din = r.din
