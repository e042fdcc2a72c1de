-- An episode begins at each instant at which a drug's number of running spells rises from 0.
WITH steps AS (
    SELECT din, instant, sum(step) AS step
    FROM (SELECT din, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS step FROM spells)
    WHERE instant IS NOT NULL
    GROUP BY din, instant
), beginnings AS (
    SELECT din, instant AS episode_start FROM steps QUALIFY sum(step) OVER (PARTITION BY din ORDER BY instant) = step
)
SELECT s.din, row_number() OVER (PARTITION BY s.din ORDER BY episode_start)::INT AS episode_no, episode_start,
    CASE WHEN bool_and(end_time IS NOT NULL) THEN max(end_time) END AS episode_end, count(*) AS report_count
FROM spells s ASOF JOIN beginnings b ON s.din = b.din AND start_time >= episode_start
GROUP BY s.din, episode_start
