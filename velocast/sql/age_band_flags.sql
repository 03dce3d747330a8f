SELECT trip_id, age,
       CASE WHEN age < 18 THEN 1 ELSE 0 END AS is_child,
       CASE WHEN age >= 18 AND age < 40 THEN 1 ELSE 0 END AS is_young,
       CASE WHEN age >= 40 AND age < 60 THEN 1 ELSE 0 END AS is_middle,
       CASE WHEN age >= 60 THEN 1 ELSE 0 END AS is_old
FROM (SELECT trip_id, CAST(year(start_time) - member_birth_year AS INTEGER) AS age FROM trip_history)
