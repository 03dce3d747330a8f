SELECT trip_id, ('0x' || substr(md5('42:' || CAST(trip_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 AS is_train
FROM trip_history
