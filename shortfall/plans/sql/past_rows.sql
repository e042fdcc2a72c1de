-- The report rows before each yearly cutoff.
SELECT cutoff_year::INT AS cutoff_year, make_timestamp(cutoff_year, 1, 1, 0, 0, 0) AS cutoff, * EXCLUDE (cutoff_year)
FROM (SELECT *, unnest(range(2020, 2025)) AS cutoff_year FROM report_rows)
WHERE year(start_time) < cutoff_year
