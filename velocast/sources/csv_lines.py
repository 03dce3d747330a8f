"""Parsing raw CSV export lines into typed trips, with a quarantine for bad lines.

Input is one row per physical line: ``file_name``, ``line_no`` and ``line``. Everything
here is a per-line expression evaluated on the JVM (regular expressions, ``try_cast``),
so parsing scales with the executors and needs no Python worker. The rules:

* a byte-order mark at the start of a file and every trailing carriage return are removed;
* blank lines and header lines (fields equal to the 17 column names) yield nothing;
* fields split on commas; a field in double quotes may hold commas, and a doubled quote
  inside it stands for one quote; an empty or ``""`` field is null;
* a line is good when it has exactly 17 fields and every non-empty field parses as its
  column's type; otherwise it is rejected with reason ``field_count`` (wrong number of
  fields, including an unterminated quote) or ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.schema import TRIP_COLUMNS, TRIP_SCHEMA

# One CSV field after its comma (the line gets a leading comma, so no match is empty and
# an empty first field is not skipped): a quoted field (quotes doubled inside) or an
# unquoted field without commas or quotes.
_FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,"]*+)'

# Value patterns accepted for each column type.
INT_PATTERN = r"^[+-]?[0-9]+$"
YEAR_PATTERN = r"^[+-]?[0-9]+(\.0)?$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

HEADER_TEXT = ",".join(TRIP_COLUMNS)
N_FIELDS = len(TRIP_COLUMNS)


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without a leading byte-order mark (first line) and trailing CRs."""
    no_bom = F.when(line_no == 1, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    return F.regexp_replace(no_bom, "\r+$", "")


def raw_fields(text: Column) -> Column:
    """The fields of a line as written (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: quotes removed, doubled quotes halved; empty or ``""`` is null."""
    quoted = field.startswith('"')
    value = F.when(
        quoted, F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    ).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _parse(value: Column, dtype: T.DataType, name: str) -> Column:
    """Typed value, or null when the text does not parse as ``dtype``."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        pattern = YEAR_PATTERN if name == "member_birth_year" else INT_PATTERN
        digits = F.regexp_replace(value, r"\.0$", "") if name == "member_birth_year" else value
        return F.when(value.rlike(pattern), digits.try_cast(dtype.simpleString()))
    if isinstance(dtype, T.DoubleType):
        return F.when(value.rlike(DOUBLE_PATTERN), value.try_cast("double"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(value.rlike(TIMESTAMP_PATTERN), value.try_cast("timestamp_ntz"))
    raise TypeError(f"unsupported column type {dtype}")


def tokenize(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (cleaned line), ``fields`` (values, unquoted) and ``shape``.

    ``shape`` is ``blank``, ``header``, ``field_count`` or ``fields`` (17 fields). A line
    whose fields do not join back to the line itself (an unterminated quote or text
    after a closing quote) counts as a field-count error.
    """
    text = clean_line(F.col("line"), F.col("line_no"))
    staged = lines.withColumn("text", text).withColumn("__raw", raw_fields(F.col("text")))
    staged = staged.withColumn("fields", F.transform("__raw", unquote))
    well_formed = F.array_join("__raw", ",") == F.col("text")
    header = F.array_join(F.transform("fields", lambda v: F.coalesce(v, F.lit(""))), ",") == F.lit(HEADER_TEXT)
    shape = (
        F.when(F.trim(F.col("text")) == "", "blank")
        .when(~well_formed | (F.size("__raw") != N_FIELDS), "field_count")
        .when(header, "header")
        .otherwise("fields")
    )
    return staged.withColumn("shape", shape).drop("__raw")


def typed_struct(fields: Column) -> Column:
    """The 17 typed trip columns, as one struct, from a 17-element ``fields`` array."""
    return F.struct(
        *[_parse(F.get(fields, i), f.dataType, f.name).alias(f.name) for i, f in enumerate(TRIP_SCHEMA.fields)]
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``typed`` values and ``status``: blank, header, good, field_count
    or bad_value.

    Only projections: each line is tokenized and parsed once (Catalyst keeps a costly
    expression that is used many times in its own projection rather than inlining it).
    """
    tok = tokenize(lines).withColumn("typed", typed_struct(F.col("fields")))
    parsed = F.lit(True)
    for i, f in enumerate(TRIP_SCHEMA.fields):
        parsed = parsed & (F.get(F.col("fields"), i).isNull() | F.col(f"typed.{f.name}").isNotNull())
    status = F.when(F.col("shape") != "fields", F.col("shape")).when(parsed, "good").otherwise("bad_value")
    return tok.withColumn("status", status)


def _emit_when(condition: Column, *columns: Column) -> Column:
    """A one-row array of ``columns`` when ``condition`` holds, else null (no row).

    Expanding it with ``inline`` selects rows without a Filter, which the optimizer would
    otherwise push below the projections and evaluate the tokenizer again for each use.
    """
    return F.when(condition, F.array(F.struct(*columns)))


def scan_export_lines(lines: DataFrame) -> DataFrame:
    """Good lines as typed trips: file_name, line_no, then the 17 trip columns."""
    c = classify_lines(lines)
    row = _emit_when(F.col("status") == "good", F.col("file_name"), F.col("line_no"), *[F.col(f"typed.{n}").alias(n) for n in TRIP_COLUMNS])
    return c.select(F.inline(row))


def rejected_export_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines that are not good, with the reason."""
    c = classify_lines(lines)
    row = _emit_when(
        F.col("status").isin("field_count", "bad_value"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("line"),
        F.col("status").alias("reason"),
    )
    return c.select(F.inline(row))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Good and rejected lines in one pass: file_name, line_no, line, ``trip`` and ``reason``.

    A good line has the 17 typed trip columns in ``trip``; a rejected one has its text in ``line`` and a
    ``reason``.
    """
    good = F.col("status") == "good"
    row = _emit_when(
        F.col("status").isin("good", "field_count", "bad_value"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("line"),
        F.when(good, F.col("typed")).alias("trip"),
        F.when(~good, F.col("status")).alias("reason"),
    )
    return classify_lines(lines).select(F.inline(row))


# Candidate types for inference, tried in this order; a column is ``string`` otherwise.
_INT_RANGE = (-(2**31), 2**31 - 1)


def infer_export_schema(lines: DataFrame) -> DataFrame:
    """Per file and header column, the first of int, bigint, double, timestamp that
    parses every non-empty value of that column in that file, else string. A file that holds
    nothing but its header has strings only.

    Every line with exactly 17 fields counts, good or not. One grouped aggregation per
    file, with partial aggregation on each task, so a very large file is not a hot task.
    """
    rows = tokenize(lines)
    counted = F.col("shape") == "fields"
    aggs = []
    for i, name in enumerate(TRIP_COLUMNS):
        v = F.get(F.col("fields"), i)
        as_long = F.when(v.rlike(INT_PATTERN), v.try_cast("bigint"))
        checks = {
            "int": as_long.between(*_INT_RANGE),
            "bigint": as_long.isNotNull(),
            "double": v.rlike(DOUBLE_PATTERN),
            "timestamp": F.when(v.rlike(TIMESTAMP_PATTERN), v.try_cast("timestamp_ntz")).isNotNull(),
        }
        for kind, ok in checks.items():
            aggs.append(F.bool_and(F.when(counted & v.isNotNull(), F.coalesce(ok, F.lit(False)))).alias(f"{name}__{kind}"))
    per_file = rows.groupBy("file_name").agg(*aggs)
    entries = []
    for name in TRIP_COLUMNS:
        inferred = F.lit("string")
        for kind in ("timestamp", "double", "bigint", "int"):
            inferred = F.when(F.col(f"{name}__{kind}") == F.lit(True), F.lit(kind)).otherwise(inferred)
        entries.append(F.struct(F.lit(name).alias("column_name"), inferred.alias("inferred_type")))
    return per_file.select("file_name", F.inline(F.array(*entries)))
