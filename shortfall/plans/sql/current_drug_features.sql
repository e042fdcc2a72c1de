SELECT * EXCLUDE (cutoff_year, cutoff) FROM drug_features WHERE cutoff_year IS NULL
