-- What each term of the stored model adds to each drug's log odds.
WITH buckets AS (
    SELECT din, first(atc_description ORDER BY id) AS first_class FROM report_rows WHERE din IS NOT NULL GROUP BY din
), terms AS (
    SELECT din,
        CASE WHEN 'class_' || first_class IN (SELECT term FROM saved_model) THEN first_class
            ELSE 'OTHER' END AS class_bucket,
        unnest((SELECT list(saved_model) FROM saved_model), recursive := true)
    FROM buckets
)
SELECT din, class_bucket, term, coalesce(raw_value, (term = 'class_' || class_bucket)::INT) AS input_value,
    CASE WHEN term = 'intercept' THEN coefficient
         ELSE coefficient * (input_value - mean) / coalesce(nullif(deviation, 0), 1) END AS contribution
FROM terms LEFT JOIN (SELECT din, term, raw_value FROM numeric_inputs WHERE side = 'current') USING (din, term)
