"""Trip table schemas and the column names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_FIELDS = [
    T.StructField("trip_id", T.LongType()),
    T.StructField("duration_sec", T.IntegerType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("start_station_id", T.IntegerType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_latitude", T.DoubleType()),
    T.StructField("start_station_longitude", T.DoubleType()),
    T.StructField("end_station_id", T.IntegerType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_latitude", T.DoubleType()),
    T.StructField("end_station_longitude", T.DoubleType()),
    T.StructField("bike_id", T.IntegerType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("member_birth_year", T.IntegerType()),
    T.StructField("member_gender", T.StringType()),
    T.StructField("bike_share_for_all_trip", T.StringType()),
]

# The 17 trip columns, in export (header) order.
TRIP_SCHEMA = T.StructType(TRIP_FIELDS)
TRIP_COLUMNS = [f.name for f in TRIP_FIELDS]

# The feed carries the arrival time of each delivery next to the trip columns.
FEED_SCHEMA = T.StructType(
    [TRIP_FIELDS[0], T.StructField("arrived_at", T.TimestampNTZType())] + TRIP_FIELDS[1:]
)

TRIP_KEY = "trip_id"
LABEL = "duration_sec"
START_TIME = "start_time"
END_TIME = "end_time"
TIME_COLUMNS = (START_TIME, END_TIME)
BIRTH_YEAR = "member_birth_year"
GENDER = "member_gender"
USER_TYPE = "user_type"
COORDINATES = (
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
)

# Names excluded from the model features even though they are numeric: keys, the label,
# the raw birth year, station and bike ids, the constant-per-export years, and one flag
# from each one-hot family so the remaining flags are not collinear.
EXCLUDED_FEATURES = (
    "trip_id",
    "duration_sec",
    "member_birth_year",
    "start_station_id",
    "end_station_id",
    "bike_id",
    "start_time_year",
    "end_time_year",
    "is_child",
    "start_time_is_evening",
    "end_time_is_evening",
)

# End-time features reveal the trip length; the leak-free preset drops them.
END_TIME_FEATURES = (
    "end_time_hour",
    "end_time_month",
    "end_time_day_in_week",
    "end_time_is_morning",
    "end_time_is_noon",
    "end_time_is_night",
)

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
