SELECT cutoff_year, din, prior_shortage_count, prior_discontinuation_count, prior_tier3_count, manufacturer_count,
    days_since_last_shortage, resolved_rate, class_bucket,
    EXISTS (
        SELECT 1 FROM report_rows r WHERE r.din = f.din AND year(start_time) - cutoff_year BETWEEN 0 AND 1
    )::INT AS label
FROM drug_features f
WHERE cutoff_year IS NOT NULL
