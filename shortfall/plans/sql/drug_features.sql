-- The features at each yearly cutoff and, with a null year, over all reports.
WITH counted AS (
    SELECT * FROM past_rows
    UNION ALL BY NAME
    SELECT *, max(start_time) OVER () AS cutoff FROM report_rows
), histories AS (
    SELECT cutoff_year, cutoff, din,
        count(*) FILTER (report_type = 'shortage') AS prior_shortage_count,
        count(*) FILTER (report_type = 'discontinuance') AS prior_discontinuation_count,
        count(*) FILTER (tier_3) AS prior_tier3_count,
        min(manufacturer_count)::DOUBLE AS makers,
        max(start_time) AS most_recent_date,
        coalesce(avg(resolved::INT), 0) AS resolved_rate,
        first(atc_description ORDER BY id) AS first_class,
        arg_min(en_drug_brand_name, id) AS brand_name,
        arg_min(atc_description, id) AS atc_description,
        ((epoch_us(cutoff) - epoch_us(max(start_time))) // 86400000000)::DOUBLE AS days
    FROM counted LEFT JOIN drug_dimension USING (din)
    WHERE din IS NOT NULL
    GROUP BY cutoff_year, cutoff, din
)
SELECT h.cutoff_year, cutoff, din, prior_shortage_count, prior_discontinuation_count, prior_tier3_count,
    coalesce(makers, median(makers) OVER (PARTITION BY h.cutoff_year)) AS manufacturer_count,
    most_recent_date, resolved_rate, coalesce(t.atc_description, 'OTHER') AS class_bucket, brand_name,
    h.atc_description, coalesce(days, median(days) OVER (PARTITION BY h.cutoff_year)) AS days_since_last_shortage
FROM histories h
LEFT JOIN yearly_top_classes t ON t.cutoff_year = coalesce(h.cutoff_year, 2024) AND t.atc_description = first_class
