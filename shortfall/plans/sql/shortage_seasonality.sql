SELECT start_month::INT AS start_month, count(id) AS shortage_count,
    count(id) / nullif(sum(count(id)) OVER (), 0) AS shortage_share
FROM range(1, 13) months(start_month) LEFT JOIN shortages ON month(start_time) = start_month
GROUP BY start_month
