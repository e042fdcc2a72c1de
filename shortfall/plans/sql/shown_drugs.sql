-- The drugs that each filter setting shows.
SELECT filter_id, s.*
FROM dashboard_filters
JOIN scored_drugs s ON risk_percent >= coalesce(min_risk, 0)
    AND coalesce(selected_class, 'All') IN ('All', atc_description)
    AND (coalesce(search_text, '') = '' OR try(regexp_matches(brand_name, search_text, 'i')))
