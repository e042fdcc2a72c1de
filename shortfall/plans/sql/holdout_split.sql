SELECT din, (('0x' || left(md5(din), 8))::BIGINT % 100)::INT AS hash_bucket,
    CASE WHEN hash_bucket < 20 THEN 'test' ELSE 'train' END AS split
FROM training_set
