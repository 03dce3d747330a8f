SELECT 'member_birth_year' AS column_name, avg(member_birth_year) AS mean FROM trip_history
