SELECT count(*) AS drugs_with_shortage, count(*) FILTER (reports > 1) AS drugs_with_repeat,
    avg((reports > 1)::INT) AS recurrence_rate
FROM (SELECT count(*) AS reports FROM shortages WHERE din IS NOT NULL GROUP BY din)
