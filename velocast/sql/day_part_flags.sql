SELECT trip_id,
       CASE WHEN hour(start_time) >= 6 AND hour(start_time) < 12 THEN 1 ELSE 0 END AS start_time_is_morning,
       CASE WHEN hour(start_time) >= 12 AND hour(start_time) < 18 THEN 1 ELSE 0 END AS start_time_is_noon,
       CASE WHEN hour(start_time) >= 18 AND hour(start_time) < 22 THEN 1 ELSE 0 END AS start_time_is_evening,
       CASE WHEN hour(start_time) >= 22 OR hour(start_time) < 6 THEN 1 ELSE 0 END AS start_time_is_night,
       CASE WHEN hour(end_time) >= 6 AND hour(end_time) < 12 THEN 1 ELSE 0 END AS end_time_is_morning,
       CASE WHEN hour(end_time) >= 12 AND hour(end_time) < 18 THEN 1 ELSE 0 END AS end_time_is_noon,
       CASE WHEN hour(end_time) >= 18 AND hour(end_time) < 22 THEN 1 ELSE 0 END AS end_time_is_evening,
       CASE WHEN hour(end_time) >= 22 OR hour(end_time) < 6 THEN 1 ELSE 0 END AS end_time_is_night
FROM trip_history
