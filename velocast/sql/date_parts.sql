SELECT trip_id,
       CAST(hour(start_time) AS INTEGER) AS start_time_hour,
       CAST(year(start_time) AS INTEGER) AS start_time_year,
       CAST(month(start_time) AS INTEGER) AS start_time_month,
       CAST(dayofmonth(start_time) AS INTEGER) AS start_time_day_in_week,
       CAST(hour(end_time) AS INTEGER) AS end_time_hour,
       CAST(year(end_time) AS INTEGER) AS end_time_year,
       CAST(month(end_time) AS INTEGER) AS end_time_month,
       CAST(dayofmonth(end_time) AS INTEGER) AS end_time_day_in_week
FROM trip_history
