SELECT cutoff_year, atc_description, count(*) AS report_count,
    row_number() OVER (PARTITION BY cutoff_year ORDER BY count(*) DESC, atc_description)::INT AS class_rank
FROM past_rows
WHERE atc_description IS NOT NULL
GROUP BY cutoff_year, atc_description
QUALIFY class_rank <= 10
