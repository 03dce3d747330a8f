"""Boundary cases of the column functions, statistics and metrics."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.functions.calendar import date_part_columns, day_part_columns, weekday
from velocast.functions.geodesic import geodesic_distance_km, geodesic_km
from velocast.functions.rider import age_band_columns, gender_code, user_type_code
from velocast.operators import stats
from velocast.plans import stages
from velocast.plans.stages import LabelIndexer, MeanImputer


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_date_parts_keep_day_of_month_and_weekday(spark):
    df = spark.createDataFrame(
        [(_ts("2017-12-31 23:50:00"),), (_ts("2018-01-01 00:10:00"),), (None,)], "t timestamp_ntz"
    )
    parts = date_part_columns("t")
    out = df.select(*[c.alias(n) for n, c in parts.items()], weekday("t").alias("wd")).collect()
    assert tuple(out[0]) == (23, 2017, 12, 31, 6)
    assert tuple(out[1]) == (0, 2018, 1, 1, 0)
    assert tuple(out[2]) == (None, None, None, None, None)
    true_weekday = df.select(date_part_columns("t", "weekday")["t_day_in_week"]).collect()
    assert [r[0] for r in true_weekday] == [6, 0, None]
    with pytest.raises(ValueError):
        date_part_columns("t", "sunday_first")


@pytest.mark.parametrize(
    "hour,expected",
    [(0, "night"), (5, "night"), (22, "night"), (23, "night"), (6, "morning"), (11, "morning"),
     (12, "noon"), (17, "noon"), (18, "evening"), (21, "evening"), (None, None)],
)
def test_day_part_flags_exactly_one(spark, hour, expected):
    t = None if hour is None else dt.datetime(2023, 5, 1, hour, 30)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    flags = day_part_columns("t")
    row = df.select(*[c.alias(n) for n, c in flags.items()]).first().asDict()
    on = [k.removeprefix("t_is_") for k, v in row.items() if v == 1]
    assert on == ([] if expected is None else [expected])
    assert all(v in (0, 1) for v in row.values())


@pytest.mark.parametrize(
    "age,expected",
    [(-1, "child"), (17, "child"), (18, "young"), (39, "young"), (40, "middle"), (59, "middle"),
     (60, "old"), (110, "old"), (None, None)],
)
def test_age_bands(spark, age, expected):
    df = spark.createDataFrame([(age,)], "age int")
    row = df.select(*[c.alias(n) for n, c in age_band_columns().items()]).first().asDict()
    on = [k.removeprefix("is_") for k, v in row.items() if v == 1]
    assert on == ([] if expected is None else [expected])


def test_fixed_codes_are_exact(spark):
    df = spark.createDataFrame(
        [("Male", "Customer"), ("Female", "Subscriber"), ("Other", "Staff"), ("male", "subscriber"),
         (None, None), ("", "Customer ")],
        "member_gender string, user_type string",
    )
    out = df.select(gender_code().alias("g"), user_type_code().alias("u")).collect()
    assert [r.g for r in out] == [0, 1, 2, 3, 3, 3]
    assert [r.u for r in out] == [1, 0, None, None, None, None]


def test_mean_imputer_truncates_for_integers_and_keeps_doubles(spark):
    ints = spark.createDataFrame([(1980,), (1981,), (1981,), (None,)], "y int")
    filled = MeanImputer(inputCol="y").fit(ints).transform(ints)
    assert filled.schema["y"].dataType.simpleString() == "int"
    assert sorted(r.y for r in filled.collect()) == [1980, 1980, 1981, 1981]
    dbl = ints.select(F.col("y").cast("double").alias("y"))
    out = MeanImputer(inputCol="y").fit(dbl).transform(dbl).collect()
    assert math.isclose(sorted(r.y for r in out)[1], 1980 + 2 / 3)


def test_mean_imputer_all_null_is_a_clear_error(spark):
    df = spark.createDataFrame([(None,), (None,)], "y int")
    with pytest.raises(ValueError, match="every value is null"):
        MeanImputer(inputCol="y").fit(df)


def test_label_indexer_ranks_by_frequency_then_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("B",)], "g string")
    model = LabelIndexer(inputCol="g", outputCol="gi").fit(df)
    assert model.getLabels() == ["c", "B", "a", "b"]
    out = {r.g: r.gi for r in model.transform(df).collect()}
    assert out == {"c": 0.0, "B": 1.0, "a": 2.0, "b": 3.0}
    table = stats.frequency_table(df, ["g"]).orderBy("index").collect()
    assert [(r["label"], r["frequency"], r["index"]) for r in table] == [("c", 2, 0.0), ("B", 1, 1.0), ("a", 1, 2.0), ("b", 1, 3.0)]


def test_label_indexer_drops_unknown_and_null(spark):
    train = spark.createDataFrame([("Subscriber",), ("Subscriber",), ("Customer",)], "u string")
    model = LabelIndexer(inputCol="u", outputCol="ui").fit(train)
    other = spark.createDataFrame([("Customer",), ("Customer",), ("Staff",), (None,)], "u string")
    assert [r.ui for r in model.transform(other).collect()] == [1.0, 1.0]


def test_target_correlation_skips_null_pairs_and_constants(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, None, 5.0), (4.0, 4.0, 5.0)], "y double, x double, c double"
    )
    out = {r.column_name: r.correlation for r in stats.target_correlation(df, ["x", "c"], "y").collect()}
    assert math.isclose(out["x"], 1.0)
    assert out["c"] is None
    empty = stats.target_correlation(df.limit(0), ["x", "c"], "y").collect()
    assert [(r.column_name, r.correlation) for r in empty] == [("x", None), ("c", None)]


def test_describe_profile_formats(spark):
    df = spark.createDataFrame(
        [(1, 0.5, "b", 2.5), (3, 1e-05, "a", None), (None, 44.470080743248566, None, None)],
        "i int, d double, s string, f float",
    )
    rows = {r.column_name: r for r in stats.describe_profile(df).collect()}
    assert (rows["i"]["count"], rows["i"]["min"], rows["i"]["max"]) == (2, "1", "3")
    assert (rows["d"]["min"], rows["d"]["max"]) == ("1e-05", "44.470080743248566")
    assert rows["s"]["mean"] is None and (rows["s"]["min"], rows["s"]["max"]) == ("a", "b")
    assert rows["f"]["stddev"] is None and rows["f"]["min"] == "2.5"


GEODESIC_CASES = [
    ((37.7, -122.45, 37.7, -122.45), 0.0),
    ((37.7, -122.45, 37.757, -122.402), 7.611168316),
    ((-30.12345, 0, -30.12344, 0.00005), 0.004944208),
    ((0, 0, 0, 1), 111.319490793),
    ((0, 179.5, 0, -179.5), 111.319490793),
    ((0, 0, 90, 0), 10001.965729312),
    ((0, 0, 0, 180), 20003.931458624),
    ((-30, 0, 29.9, 179.8), 19989.832828),
]


@pytest.mark.parametrize("coords,km", GEODESIC_CASES)
def test_geodesic_vectors(coords, km):
    got = geodesic_km(*[[v] for v in coords])[0]
    assert abs(got - km) <= 1e-6 * max(1.0, km)


def test_geodesic_invalid_and_symmetry(spark):
    rng = np.random.default_rng(7)
    n = 2000
    lat1, lat2 = rng.uniform(-90, 90, n), rng.uniform(-90, 90, n)
    lon1, lon2 = rng.uniform(-180, 180, n), rng.uniform(-180, 180, n)
    assert np.allclose(geodesic_km(lat1, lon1, lat2, lon2), geodesic_km(lat2, lon2, lat1, lon1), rtol=1e-9, atol=1e-9)
    df = spark.createDataFrame(
        [(None, 0.0, 1.0, 1.0), (float("nan"), 0.0, 1.0, 1.0), (91.0, 0.0, 1.0, 1.0), (0.0, 181.0, 1.0, 1.0),
         (37.7, -122.45, 37.757, -122.402)],
        "a double, b double, c double, d double",
    )
    out = [r[0] for r in df.select(geodesic_distance_km("a", "b", "c", "d")).collect()]
    assert out[:4] == [None, None, None, None]
    assert abs(out[4] - 7.611168316) < 1e-6


@pytest.mark.parametrize("n", [31, 33, 300])
def test_labels_become_ranks_however_many_there_are(spark, n):
    labels = [f"label-{i:04d}" for i in range(n)]
    df = spark.createDataFrame([(x,) for x in [*labels, None, "unknown"]], "g string")
    model = stages.LabelIndexerModel(inputCol="g", outputCol="gi", labels=labels)
    out = model.transform(df)
    assert {r.g: r.gi for r in out.collect()} == {x: float(i) for i, x in enumerate(labels)}
    assert "Join" not in out._jdf.queryExecution().executedPlan().toString()
    assert not out.schema["gi"].metadata
