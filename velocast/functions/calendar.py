"""Calendar columns derived from wall-clock trip times, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts by wall-clock hour: (name, first hour, hour after the last). Night wraps midnight.
DAY_PARTS = (
    ("is_morning", 6, 12),
    ("is_noon", 12, 18),
    ("is_evening", 18, 22),
    ("is_night", 22, 6),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_part_columns(time_col: str, day_in_week: str = "day_of_month") -> dict[str, Column]:
    """``<t>_hour``, ``<t>_year``, ``<t>_month`` and ``<t>_day_in_week``.

    ``<t>_day_in_week`` holds the day of the month by default, which is what the trip
    model was built on; ``day_in_week="weekday"`` gives the true weekday, Monday 0.
    """
    t = F.col(time_col)
    if day_in_week == "day_of_month":
        dow = F.dayofmonth(t)
    elif day_in_week == "weekday":
        dow = F.weekday(t)
    else:
        raise ValueError(f"day_in_week must be 'day_of_month' or 'weekday', not {day_in_week!r}")
    return {
        f"{time_col}_hour": F.hour(t),
        f"{time_col}_year": F.year(t),
        f"{time_col}_month": F.month(t),
        f"{time_col}_day_in_week": dow,
    }


def weekday(time_col) -> Column:
    """Weekday of a wall-clock time, Monday 0 through Sunday 6; null for null."""
    return F.weekday(_col(time_col))


def range_flag(value: Column, lo: int | None, hi: int | None) -> Column:
    """1 when ``lo <= value < hi`` (either bound may be open), else 0; 0 for null."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (value >= lo)
    if hi is not None:
        cond = cond & (value < hi)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def day_part_columns(time_col: str) -> dict[str, Column]:
    """0/1 day-part flags of a time column; all four are 0 for a null time."""
    hour = F.hour(F.col(time_col))
    out = {}
    for name, lo, hi in DAY_PARTS:
        if lo < hi:
            flag = range_flag(hour, lo, hi)
        else:  # wraps midnight
            flag = F.when((hour >= lo) | (hour < hi), F.lit(1)).otherwise(F.lit(0))
        out[f"{time_col}_{name}"] = flag
    return out
