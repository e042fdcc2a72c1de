SELECT row_number() OVER (ORDER BY prior_shortage_count DESC, din)::INT AS position, din, prior_shortage_count,
    days_since_last_shortage::BIGINT AS days_since_last_shortage, label = 1 AS reported_again
FROM training_set
QUALIFY position <= 15
