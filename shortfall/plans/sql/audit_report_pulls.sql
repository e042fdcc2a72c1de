WITH announced AS (
    SELECT pull_id, coalesce(try_cast(document ->> 'total' AS BIGINT), 0) AS stated_total,
        coalesce(try_cast(document ->> 'total_pages' AS BIGINT), 1) AS stated_pages,
        try_cast(document ->> 'limit' AS BIGINT) AS stated_limit,
        coalesce(try_cast(document ->> 'remaining' AS BIGINT), 0) AS remaining,
        count(*) OVER (PARTITION BY pull_id) AS usable
    FROM usable_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id)
), collected AS (
    SELECT pull_id, count(*) AS records, count(DISTINCT id) AS reports,
        first(id ORDER BY page_id, position) AS sample_id
    FROM (SELECT *, try_cast(record ->> 'id' AS BIGINT) AS id FROM page_records)
    GROUP BY pull_id
)
SELECT pull_id, pages, pages - coalesce(usable, 0) AS unusable_pages, stated_total, stated_pages, stated_limit,
    remaining, coalesce(records, 0) AS records, coalesce(reports, 0) AS distinct_reports,
    stated_total - coalesce(reports, 0) AS missing_reports, sample_id
FROM (SELECT pull_id, count(*) AS pages FROM report_pages GROUP BY pull_id)
LEFT JOIN announced USING (pull_id)
LEFT JOIN collected USING (pull_id)
