SELECT atc_description, count(*) AS drug_count, sum(shortage_reports)::BIGINT AS shortage_count,
    count(*) / sum(count(*)) OVER () AS drug_share,
    sum(shortage_reports) / nullif(sum(sum(shortage_reports)) OVER (), 0) AS shortage_share,
    shortage_share / drug_share AS representation_ratio
FROM (
    SELECT arg_min(atc_description, id) FILTER (atc_description IS NOT NULL) AS atc_description,
        count(*) FILTER (report_type = 'shortage') AS shortage_reports
    FROM distinct_reports
    WHERE din IS NOT NULL
    GROUP BY din
)
WHERE atc_description IS NOT NULL
GROUP BY atc_description
