SELECT trip_id,
       CAST(isodow(start_time) - 1 AS INTEGER) AS start_time_weekday,
       CAST(isodow(end_time) - 1 AS INTEGER) AS end_time_weekday
FROM trip_history
