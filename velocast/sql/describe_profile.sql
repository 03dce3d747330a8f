SELECT 'trip_id' AS column_name, count(trip_id) AS count, avg(trip_id) AS mean, stddev_samp(trip_id) AS stddev, CAST(min(trip_id) AS VARCHAR) AS min, CAST(max(trip_id) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'duration_sec' AS column_name, count(duration_sec) AS count, avg(duration_sec) AS mean, stddev_samp(duration_sec) AS stddev, CAST(min(duration_sec) AS VARCHAR) AS min, CAST(max(duration_sec) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'start_station_id' AS column_name, count(start_station_id) AS count, avg(start_station_id) AS mean, stddev_samp(start_station_id) AS stddev, CAST(min(start_station_id) AS VARCHAR) AS min, CAST(max(start_station_id) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'start_station_name' AS column_name, count(start_station_name) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, min(start_station_name) AS min, max(start_station_name) AS max FROM trip_history
UNION ALL
SELECT 'start_station_latitude' AS column_name, count(start_station_latitude) AS count, avg(start_station_latitude) AS mean, stddev_samp(start_station_latitude) AS stddev, CAST(min(start_station_latitude) AS VARCHAR) AS min, CAST(max(start_station_latitude) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'start_station_longitude' AS column_name, count(start_station_longitude) AS count, avg(start_station_longitude) AS mean, stddev_samp(start_station_longitude) AS stddev, CAST(min(start_station_longitude) AS VARCHAR) AS min, CAST(max(start_station_longitude) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'end_station_id' AS column_name, count(end_station_id) AS count, avg(end_station_id) AS mean, stddev_samp(end_station_id) AS stddev, CAST(min(end_station_id) AS VARCHAR) AS min, CAST(max(end_station_id) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'end_station_name' AS column_name, count(end_station_name) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, min(end_station_name) AS min, max(end_station_name) AS max FROM trip_history
UNION ALL
SELECT 'end_station_latitude' AS column_name, count(end_station_latitude) AS count, avg(end_station_latitude) AS mean, stddev_samp(end_station_latitude) AS stddev, CAST(min(end_station_latitude) AS VARCHAR) AS min, CAST(max(end_station_latitude) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'end_station_longitude' AS column_name, count(end_station_longitude) AS count, avg(end_station_longitude) AS mean, stddev_samp(end_station_longitude) AS stddev, CAST(min(end_station_longitude) AS VARCHAR) AS min, CAST(max(end_station_longitude) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'bike_id' AS column_name, count(bike_id) AS count, avg(bike_id) AS mean, stddev_samp(bike_id) AS stddev, CAST(min(bike_id) AS VARCHAR) AS min, CAST(max(bike_id) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'user_type' AS column_name, count(user_type) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, min(user_type) AS min, max(user_type) AS max FROM trip_history
UNION ALL
SELECT 'member_birth_year' AS column_name, count(member_birth_year) AS count, avg(member_birth_year) AS mean, stddev_samp(member_birth_year) AS stddev, CAST(min(member_birth_year) AS VARCHAR) AS min, CAST(max(member_birth_year) AS VARCHAR) AS max FROM trip_history
UNION ALL
SELECT 'member_gender' AS column_name, count(member_gender) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, min(member_gender) AS min, max(member_gender) AS max FROM trip_history
UNION ALL
SELECT 'bike_share_for_all_trip' AS column_name, count(bike_share_for_all_trip) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, min(bike_share_for_all_trip) AS min, max(bike_share_for_all_trip) AS max FROM trip_history
