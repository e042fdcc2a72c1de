SELECT id, page_id, count(*) OVER (PARTITION BY id) AS times_seen, din, en_drug_brand_name, atc_description,
    report_type, status, anticipated_start_date, actual_start_date, actual_end_date, resolved, tier_3
FROM ingest_report_pages
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, position DESC) = 1
