SELECT trip_id,
       CASE member_gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 WHEN 'Other' THEN 2 ELSE 3 END AS member_gender
FROM trip_history
