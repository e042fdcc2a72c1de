-- The six numeric features as rows, for the training set and for the current features.
SELECT CASE WHEN cutoff_year IS NULL THEN 'current' ELSE 'train' END AS side, din,
    unnest([
        'prior_shortage_count', 'prior_discontinuation_count', 'prior_tier3_count',
        'manufacturer_count', 'days_since_last_shortage', 'resolved_rate'
    ]) AS term,
    unnest(range(1, 7))::INT AS position,
    unnest([
        prior_shortage_count, prior_discontinuation_count, prior_tier3_count,
        coalesce(manufacturer_count, 0), coalesce(days_since_last_shortage, 0), resolved_rate
    ]) AS raw_value
FROM drug_features
WHERE cutoff_year IS NULL OR cutoff_year = 2024
