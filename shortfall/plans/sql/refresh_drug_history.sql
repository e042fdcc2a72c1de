WITH states AS (
    SELECT is_new, din, count(*) AS report_count, count(*) FILTER (report_type = 'shortage') AS shortage_count,
        count(*) FILTER (report_type = 'discontinuance') AS discontinuation_count,
        count(*) FILTER (tier_3) AS tier3_count,
        count(*) FILTER (resolved) AS resolved_count, max(start_time) AS most_recent_date
    FROM (SELECT false AS is_new, * FROM distinct_reports UNION ALL SELECT true, * FROM winning_versions)
    WHERE din IS NOT NULL
    GROUP BY is_new, din
), earlier AS (
    SELECT * EXCLUDE (is_new) FROM states WHERE NOT is_new
), later AS (
    SELECT * EXCLUDE (is_new) FROM states WHERE is_new
)
SELECT din, CASE WHEN din IN (SELECT din FROM earlier) THEN 'changed' ELSE 'added' END AS change_kind, * EXCLUDE (din)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT din, 'removed', 0, 0, 0, 0, 0, NULL FROM earlier ANTI JOIN later USING (din)
