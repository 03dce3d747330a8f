"""Global statistics of trip tables, each computed in a single aggregation pass."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
_REAL = (T.FloatType, T.DoubleType)


def column_mean(df: DataFrame, column: str = "member_birth_year") -> DataFrame:
    """One row: the column name and the mean of its non-null values (null if none)."""
    return df.agg(F.avg(F.col(column)).cast("double").alias("mean")).select(
        F.lit(column).alias("column_name"), "mean"
    )


@pandas_udf(T.StringType())
def _shortest_text(value: pd.Series, kind: pd.Series) -> pd.Series:
    """Shortest round-trip decimal text of a double, or of a float for kind 'float'."""
    out = []
    for v, k in zip(value, kind):
        if pd.isna(v):
            out.append(None)
        elif k == "float":
            out.append(str(np.float32(v)))
        else:
            out.append(repr(float(v)))
    return pd.Series(out, dtype=object)


def describe_profile(df: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric and string column.

    One row per column typed int, bigint, float, double or string (timestamps and other
    types are skipped), in schema order. Mean and stddev are null for strings; stddev is
    null below two values. Min and max are text: integers as written, reals in shortest
    round-trip form, strings verbatim (compared by code point). All statistics come from
    one aggregation over the table; only the per-column summary is formatted afterwards.
    """
    entries = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        dt = f.dataType
        if isinstance(dt, _INTEGRAL):
            kind, mean, std = "integral", F.avg(c), F.stddev_samp(c)
            lo, hi = F.min(c).cast("string"), F.max(c).cast("string")
            lo_r = hi_r = F.lit(None).cast("double")
        elif isinstance(dt, _REAL):
            kind = "float" if isinstance(dt, T.FloatType) else "double"
            mean, std = F.avg(c), F.stddev_samp(c)
            lo = hi = F.lit(None).cast("string")
            lo_r, hi_r = F.min(c).cast("double"), F.max(c).cast("double")
        elif isinstance(dt, T.StringType):
            kind = "string"
            mean = std = F.lit(None).cast("double")
            lo, hi = F.min(c), F.max(c)
            lo_r = hi_r = F.lit(None).cast("double")
        else:
            continue
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(kind).alias("kind"),
                F.count(c).alias("count"),
                mean.cast("double").alias("mean"),
                std.cast("double").alias("stddev"),
                lo.alias("min_text"),
                hi.alias("max_text"),
                lo_r.alias("min_real"),
                hi_r.alias("max_real"),
            )
        )
    summary = df.agg(F.array(*entries).alias("s")).select(F.inline("s"))
    real = F.col("kind").isin("float", "double")
    return summary.select(
        "column_name",
        "count",
        "mean",
        "stddev",
        F.when(real, _shortest_text("min_real", "kind")).otherwise(F.col("min_text")).alias("min"),
        F.when(real, _shortest_text("max_real", "kind")).otherwise(F.col("max_text")).alias("max"),
    )


def target_correlation(df: DataFrame, columns: Sequence[str], target: str = "duration_sec") -> DataFrame:
    """Pearson correlation of each column with ``target`` over rows where both are non-null.

    Null when fewer than two pairs remain or either side is constant over them. Each row
    is unpivoted into one (column position, x, y) cell per column and the co-moments are
    aggregated by position: three small aggregates that stay in generated code (one wide
    aggregation over every column would exceed the code generator's field limit), and
    partial aggregation sends one row per column and task to the shuffle.
    """
    y = F.col(target).cast("double")
    cells = df.select(
        F.posexplode(F.array(*[F.col(f"`{name}`").cast("double") for name in columns])).alias("pos", "x"),
        y.alias("y"),
    )
    corr = F.try_divide(F.regr_sxy("y", "x"), F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x")))
    names = F.array(*[F.lit(name) for name in columns])
    per_position = cells.groupBy("pos").agg(corr.alias("correlation"))
    # Every column gets a row, even over an empty table (one row per column, a bounded size).
    positions = df.sparkSession.range(len(columns)).select(F.col("id").cast("int").alias("pos"))
    return (
        positions.join(F.broadcast(per_position), "pos", "left")
        .orderBy("pos")
        .select(F.element_at(names, F.col("pos") + 1).alias("column_name"), "correlation")
    )


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and non-null label: its row count and its rank by falling frequency.

    Ties rank by label in code-point order; ``index`` is the 0-based rank as a double,
    which is the dictionary the label indexer fits. Labels are counted with partial
    aggregation, so a hot label costs one row per task before the shuffle.
    """
    pairs = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in columns])
        )
    )
    counts = pairs.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    rank = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("label").asc())
    return counts.withColumn("index", (F.row_number().over(rank) - 1).cast("double"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
