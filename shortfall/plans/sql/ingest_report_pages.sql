SELECT page_id, position, try_cast(record ->> 'id' AS BIGINT) AS id, record ->> 'din' AS din,
    record ->> 'en_drug_brand_name' AS en_drug_brand_name, record ->> 'company_name' AS company_name,
    record ->> 'atc_number' AS atc_number, record ->> 'atc_description' AS atc_description,
    record ->> '$.type.label' AS report_type, record ->> 'status' AS status,
    record ->> '$.shortage_reason.en_reason' AS shortage_reason_label,
    record ->> 'anticipated_start_date' AS anticipated_start_date, record ->> 'actual_start_date' AS actual_start_date,
    record ->> 'actual_end_date' AS actual_end_date, try_cast(record ->> 'resolved' AS BOOLEAN) AS resolved,
    try_cast(record ->> 'avoided' AS BOOLEAN) AS avoided, try_cast(record ->> 'tier_3' AS BOOLEAN) AS tier_3,
    record ->> 'en_comments' AS en_comments
FROM page_records
