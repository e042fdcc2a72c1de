SELECT factor, factor_level, count(*) AS drugs, sum(label)::BIGINT AS positives, avg(label) AS label_rate
FROM (
    SELECT label, unnest(['shortages', 'years_since', 'tier3', 'manufacturers', 'class']) AS factor,
        unnest([
            ['0', '1', '2', '3', '4', '5+'][1 + least(prior_shortage_count, 5)],
            ['0', '1', '2', '3', '4', '5+'][1 + least(days_since_last_shortage::BIGINT // 365, 5)],
            CASE WHEN prior_tier3_count > 0 THEN 'yes' ELSE 'no' END,
            CASE WHEN coalesce(manufacturer_count, 0) < 1 THEN 'unknown' WHEN manufacturer_count < 2 THEN '1'
                 WHEN manufacturer_count < 5 THEN '2-4' ELSE '5+' END,
            class_bucket
        ]) AS factor_level
    FROM training_set
)
GROUP BY factor, factor_level
