"""Leaving out most rows that a join would drop, before they are shuffled for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers of 64 bits in the bitmap of keys: at most 4 MB are sent to every executor.
WORDS = 1 << 19


def _place(key: Column) -> tuple[Column, Column]:
    """Number and bit of a key in the bitmap."""
    hashed = F.xxhash64(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int"))
    return F.pmod(F.shiftright(hashed, 6), F.lit(WORDS)), bit


def possible_matches(df: DataFrame, on: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``on`` is in the only column of ``keys``, and a few more.

    The bitmap has the same size for any number of keys; the more there are, the more rows pass that
    have no match, so a join must follow.
    """
    number, bit = _place(F.col(keys.columns[0]))
    marks = keys.select(number.alias("marks_at"), bit.alias("bit")).groupBy("marks_at").agg(F.bit_or("bit").alias("marks"))
    number, bit = _place(df[on])
    return df.join(F.broadcast(marks), number == F.col("marks_at")).where(F.col("marks").bitwiseAND(bit) != 0).select(*[df[c] for c in df.columns])
