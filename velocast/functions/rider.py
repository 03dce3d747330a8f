"""Rider columns: age, age bands and fixed integer codes for category labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from velocast.functions.calendar import range_flag

# Age bands: (flag, lowest age, age after the highest). 60 counts as old.
AGE_BANDS = (
    ("is_child", None, 18),
    ("is_young", 18, 40),
    ("is_middle", 40, 60),
    ("is_old", 60, None),
)

# Fixed label codes; comparison is exact and case-sensitive.
GENDER_CODES = {"Male": 0, "Female": 1, "Other": 2}
GENDER_OTHERWISE = 3
USER_TYPE_CODES = {"Customer": 1, "Subscriber": 0}


def rider_age(start_time: str = "start_time", birth_year: str = "member_birth_year") -> Column:
    """Calendar year of the trip start minus the birth year; null when either is null."""
    return F.year(F.col(start_time)) - F.col(birth_year)


def age_band_columns(age: str = "age") -> dict[str, Column]:
    """0/1 age-band flags; exactly one is 1 for a non-null age, all 0 for null."""
    a = F.col(age)
    return {name: range_flag(a, lo, hi) for name, lo, hi in AGE_BANDS}


def code_mapping(column: str, codes: Mapping[str, int], otherwise: int | None = None) -> Column:
    """Exact, case-sensitive label-to-code mapping; unknown labels and nulls get ``otherwise``."""
    c = F.col(column)
    expr = None
    for label, code in codes.items():
        expr = F.when(c == F.lit(label), F.lit(code)) if expr is None else expr.when(c == F.lit(label), F.lit(code))
    if expr is None:
        return F.lit(otherwise).cast("int")
    if otherwise is not None:
        expr = expr.otherwise(F.lit(otherwise))
    return expr.cast("int")


def gender_code(column: str = "member_gender") -> Column:
    """Male 0, Female 1, Other 2, anything else (null included) 3."""
    return code_mapping(column, GENDER_CODES, GENDER_OTHERWISE)


def user_type_code(column: str = "user_type") -> Column:
    """Customer 1, Subscriber 0, anything else null."""
    return code_mapping(column, USER_TYPE_CODES, None)
