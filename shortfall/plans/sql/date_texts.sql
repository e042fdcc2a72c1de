-- Every well-formed date text, with its instant in UTC.
SELECT date_text,
    try_cast(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') AS TIMESTAMP)
        - to_minutes(coalesce(
            try_cast(part.sign || '1' AS INT) * (try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT)), 0
        )) AS instant
FROM (
    SELECT date_text,
        regexp_extract(
            date_text,
            '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])([01]\d):([0-5]\d))?)? *$',
            ['day', 'clock', 'sign', 'hours', 'minutes']
        ) AS part
    FROM (
        SELECT unnest([anticipated_start_date, actual_start_date, actual_end_date]) AS date_text FROM reports
        UNION SELECT unnest([anticipated_start_date, actual_start_date, actual_end_date]) FROM report_updates
    )
)
WHERE part.day >= '0001'
