SELECT id, raw_din AS din, en_drug_brand_name, company_name, atc_number, atc_description, report_type, status,
    shortage_reason_label, anticipated_start_date, actual_start_date, actual_end_date, resolved, avoided, tier_3,
    en_comments, updated_at, update_id,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN id IN (SELECT id FROM reports) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM winning_versions
