"""Projections and row filters over trip tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.rider import rider_age
from velocast.schema import EXCLUDED_FEATURES, NUMERIC_TYPES


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly the named columns, in the given order."""
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """All other columns in their order; names that do not exist are ignored."""
    return df.drop(*columns)


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where none of ``columns`` is null (empty strings are not null).

    Written as ``IS NOT NULL`` predicates so the scan can skip row groups without values.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_max_age(df: DataFrame, limit: int = 110, age_col: str = "age") -> DataFrame:
    """Rows whose age is below ``limit``; a null age drops, negative ages stay."""
    if age_col not in df.columns:
        df = df.withColumn(age_col, rider_age())
    return df.where(F.col(age_col) < limit)


def numeric_feature_columns(
    schema: T.StructType, excluded: Iterable[str] = EXCLUDED_FEATURES
) -> list[str]:
    """Names of int, bigint, float and double columns in schema order, minus ``excluded``.

    Reads only the schema, so it runs no Spark job.
    """
    skip = set(excluded)
    return [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]
