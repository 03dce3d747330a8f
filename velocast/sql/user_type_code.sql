SELECT trip_id,
       CASE user_type WHEN 'Customer' THEN 1 WHEN 'Subscriber' THEN 0 END AS user_type
FROM trip_history
