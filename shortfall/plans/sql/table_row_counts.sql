SELECT 'reports' AS table_name, count(*) AS row_count FROM reports
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'ingredients', count(*) FROM ingredients
UNION ALL SELECT 'published_scores', count(*) FROM published_scores
