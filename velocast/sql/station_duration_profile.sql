SELECT start_station_id,
       count(*) AS trips,
       count(*) / (SELECT count(*) FROM trip_history) AS trip_share,
       quantile_cont(duration_sec, 0.10) AS p10_sec,
       quantile_cont(duration_sec, 0.50) AS p50_sec,
       quantile_cont(duration_sec, 0.90) AS p90_sec,
       quantile_cont(duration_sec, 0.99) AS p99_sec
FROM trip_history
GROUP BY start_station_id
