-- Every version of a report with its plain DIN and its instants.
SELECT v.* EXCLUDE (din, updated_at, received_at), v.din AS raw_din, d.din,
    actual.instant AS actual_start_time, anticipated.instant AS anticipated_start_time,
    coalesce(actual.instant, anticipated.instant) AS start_time, ending.instant AS end_time,
    make_timestamp(epoch_us(v.updated_at)) AS updated_at, make_timestamp(epoch_us(v.received_at)) AS received_at
FROM raw_versions v
LEFT JOIN din_spellings d ON d.spelling = v.din
LEFT JOIN date_texts actual ON actual.date_text = v.actual_start_date
LEFT JOIN date_texts anticipated ON anticipated.date_text = v.anticipated_start_date
LEFT JOIN date_texts ending ON ending.date_text = v.actual_end_date
