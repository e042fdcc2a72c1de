SELECT 0 AS position, 'All' AS class_option
UNION ALL
SELECT row_number() OVER (ORDER BY atc_description)::INT, atc_description
FROM published_scores
WHERE atc_description IS NOT NULL
GROUP BY atc_description
