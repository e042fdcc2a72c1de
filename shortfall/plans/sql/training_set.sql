SELECT * EXCLUDE (cutoff_year, cutoff),
    EXISTS (SELECT 1 FROM report_rows r WHERE r.din = f.din AND start_time >= cutoff)::INT AS label
FROM drug_features f
WHERE cutoff_year = 2024
