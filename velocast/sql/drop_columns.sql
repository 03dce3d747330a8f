SELECT * EXCLUDE (duration_sec) FROM trip_batch
