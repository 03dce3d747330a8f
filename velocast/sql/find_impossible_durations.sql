WITH trips AS (
  SELECT DISTINCT trip_id, bike_id, duration_sec, start_time, end_time FROM trip_history
), followed AS (
  SELECT *,
         lead(trip_id) OVER (PARTITION BY bike_id ORDER BY start_time, trip_id) AS next_trip_id,
         lead(start_time) OVER (PARTITION BY bike_id ORDER BY start_time, trip_id) AS next_start_time
  FROM trips
)
SELECT * FROM followed WHERE end_time > next_start_time
