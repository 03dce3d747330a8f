SELECT trip_id,
       coalesce(member_birth_year,
                (SELECT CAST(trunc(avg(member_birth_year)) AS INTEGER) FROM trip_history)) AS member_birth_year
FROM trip_history
