SELECT trip_id, start_time, user_type, duration_sec FROM trip_history
