-- The shortages that came about, with a drug and a stretch of time.
SELECT * FROM shortages
WHERE din IS NOT NULL AND start_time IS NOT NULL AND avoided IS NOT TRUE AND (end_time IS NULL OR end_time > start_time)
