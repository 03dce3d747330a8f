WITH labels AS (
    SELECT 'member_gender' AS column_name, member_gender AS label FROM trip_history
    UNION ALL
    SELECT 'user_type', user_type FROM trip_history
), counts AS (
    SELECT column_name, label, count(*) AS frequency FROM labels WHERE label IS NOT NULL GROUP BY ALL
)
SELECT column_name, label, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, label) - 1 AS DOUBLE) AS index
FROM counts
