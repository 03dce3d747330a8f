"""Reading the trip tables with explicit schemas (no inference, no sampling pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocast.schema import FEED_SCHEMA, TRIP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """A trip table (history or batch) under the explicit 17-column trip schema."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The trip feed (arrival time plus trip columns) as a bounded table."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("file_name string, line_no bigint, line string").parquet(path)
