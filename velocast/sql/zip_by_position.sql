WITH h AS (SELECT row_number() OVER (ORDER BY trip_id) - 1 AS id, trip_id FROM trip_history),
     b AS (SELECT row_number() OVER (ORDER BY trip_id) - 1 AS id, trip_id FROM trip_batch)
SELECT coalesce(h.id, b.id) AS id, h.trip_id AS history_trip_id, b.trip_id AS batch_trip_id
FROM h FULL OUTER JOIN b ON h.id = b.id
