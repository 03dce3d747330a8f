"""Percentiles per group and distribution gaps, against plain computations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.operators.distributions import distribution_gaps, group_percentiles


def test_percentiles_when_one_group_holds_most_rows(spark):
    rng = random.Random(1)
    rows = [("terminal" if rng.random() < 0.9 else rng.choice(["a", "b", None]), rng.choice([None, *range(-5, 500)])) for _ in range(4000)]
    df = spark.createDataFrame(rows, "station string, sec int").repartition(7)
    found = {r.station: r for r in group_percentiles(df, "station", "sec", [0, 10, 50, 99]).collect()}
    assert set(found) == {"terminal", "a", "b", None}
    for station, row in found.items():
        own = [s for g, s in rows if g == station]
        assert row.rows == len(own) and row.share == pytest.approx(len(own) / len(rows))
        known = [s for s in own if s is not None]
        assert [row.p0, row.p10, row.p50, row.p99] == pytest.approx(np.percentile(known, [0, 10, 50, 99]).tolist())


def _gap(a, b):
    """Largest difference between two empirical distributions, over every value that occurs."""
    return max(abs(np.mean([x <= v for x in a]) - np.mean([x <= v for x in b])) for v in {*a, *b})


def test_gaps_with_ties_nulls_and_nan(spark):
    rng = random.Random(2)
    side = lambda n, shift: [(rng.choice([None, float("nan"), 0.0, -0.0, *(rng.gauss(shift, 1) for _ in range(6))]), rng.randrange(5 + shift), None) for _ in range(n)]
    left, right = side(900, 0), side(300, 1)
    schema = "x double, `k.n` int, none float"
    frames = [spark.createDataFrame(rows, schema).repartition(5) for rows in (left, right)]
    found = distribution_gaps(*frames, ["x", "k.n", "none"]).collect()
    assert [r.column_name for r in found] == ["x", "k.n", "none"]
    for i, row in enumerate(found[:2]):
        a, b = ([r[i] for r in rows if r[i] is not None and r[i] == r[i]] for rows in (left, right))
        assert (row.left_count, row.right_count) == (len(a), len(b))
        assert (row.left_mean, row.right_mean, row.gap) == pytest.approx((np.mean(a), np.mean(b), _gap(a, b)))
    assert tuple(found[2])[1:] == (0, 0, None, None, None)


def test_gap_of_equal_repeated_and_separate_tables(spark):
    one = spark.range(1, 5).select(F.col("id").alias("v"))
    gap = lambda a, b: distribution_gaps(a, b, ["v"]).first().gap
    assert gap(one, one.union(one)) == 0
    assert gap(one, one.where("v > 2")) == 0.5
    assert gap(one, one.select((F.col("v") + 10).alias("v"))) == 1
    assert gap(one, one.limit(0)) is None
