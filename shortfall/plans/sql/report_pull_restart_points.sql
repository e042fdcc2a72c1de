WITH RECURSIVE latest AS (
    SELECT pull_id, page_offset, records,
        records = 0 OR coalesce(try_cast(document ->> 'remaining' AS BIGINT), 0) <= 0 AS is_final
    FROM usable_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, page_offset)
), walk AS (
    SELECT pull_id, 0::BIGINT AS page_offset, greatest(max(page_limit), 1) AS step FROM report_pages GROUP BY pull_id
    UNION ALL
    SELECT pull_id, page_offset + step, step FROM walk JOIN latest USING (pull_id, page_offset) WHERE NOT is_final
)
SELECT pull_id, coalesce(bool_or(is_final), false) AS finished,
    CASE WHEN NOT finished THEN max(page_offset) END AS next_offset,
    count(records) AS pages_kept, coalesce(sum(records), 0)::BIGINT AS records_kept
FROM walk LEFT JOIN latest USING (pull_id, page_offset)
GROUP BY pull_id
