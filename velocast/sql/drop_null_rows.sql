SELECT * FROM trip_history WHERE member_gender IS NOT NULL
