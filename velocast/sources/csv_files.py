"""Writing trip tables as CSV files and reading them back without loss.

The options are chosen so that a round trip is exact: timestamps keep microseconds,
doubles are written in round-trip form, leading and trailing spaces are kept, quotes are
doubled inside quoted fields, an empty string is written ``""`` while a null is written
as nothing, and values spanning lines are quoted and read back whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "encoding": "UTF-8",
}

_WRITE = {**_COMMON, "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# The writer writes a null as an empty unquoted field and an empty string as "". The reader
# turns the empty unquoted field into its null marker, and only a marker different from the
# empty string keeps the two apart; a NUL character does not occur in trip text.
_READ_NULL_MARKER = "\u0000"

_READ = {
    **_COMMON,
    "nullValue": _READ_NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_trips_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``df`` as header CSV files under ``path`` (one file per task).

    ``mode`` is a Spark save mode; the default refuses to write into an existing folder.
    No index column is added.
    """
    df.write.mode(mode).options(**_WRITE).csv(path)


def read_trips_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads header CSV files, such as those :func:`write_trips_csv` writes.

    With ``schema`` (the normal case) nothing is inferred and malformed rows fail the
    read. Without it, column types are inferred from the values, which costs an extra
    pass over the files; integer-valued columns come back as int, fractional ones as
    double, times as timestamps, everything else as string.
    ``multiLine`` keeps quoted line breaks inside a value; each file is then read by one
    task, so read parallelism follows the number of files.
    """
    reader = spark.read.options(**_READ)
    if schema is None:
        return reader.option("inferSchema", "true").option("mode", "PERMISSIVE").csv(path)
    return reader.schema(schema).csv(path)
