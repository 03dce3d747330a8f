SELECT trip_id, age
FROM (SELECT trip_id, CAST(year(start_time) - member_birth_year AS INTEGER) AS age FROM trip_history)
WHERE age < 110
