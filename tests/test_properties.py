"""Property tests: tokenizer round trips, one-hot flags, split partition, distance axioms."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from velocast.functions.calendar import day_part_columns
from velocast.functions.geodesic import geodesic_km
from velocast.functions.rider import age_band_columns
from velocast.operators.split import is_train
from velocast.sources import csv_lines

# Made-up field text: letters, digits, spaces, commas, quotes and a few non-ASCII letters.
FIELD = st.text(alphabet=st.sampled_from(list('ab Z09,"ßé#-.')), max_size=12)


def _write_field(value, quote_all):
    if quote_all or any(ch in value for ch in ',"'):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=20), min_size=1, max_size=20), st.booleans())
def test_tokenizer_round_trips_written_fields(spark, rows, quote_all):
    lines = [(f"f{i}.csv", i + 2, ",".join(_write_field(v, quote_all) for v in row)) for i, row in enumerate(rows)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.fields, r.shape) for r in csv_lines.tokenize(df).collect()}
    for i, row in enumerate(rows):
        fields, shape = got[i + 2]
        text = lines[i][2]
        if text.strip() == "":
            assert shape == "blank"
            continue
        assert fields == [None if v == "" else v for v in row]
        assert shape == ("fields" if len(row) == 17 else "field_count")


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 1, 1))), min_size=1, max_size=30))
def test_exactly_one_day_part(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    flags = list(day_part_columns("t").values())
    sums = [r[0] for r in df.select(sum(flags).alias("s")).collect()]
    assert sums == [0 if t is None else 1 for t in times]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-200, 300)), min_size=1, max_size=30))
def test_exactly_one_age_band(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    sums = [r[0] for r in df.select(sum(age_band_columns().values()).alias("s")).collect()]
    assert sums == [0 if a is None else 1 for a in ages]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 2**62), min_size=1, max_size=50), st.integers(1, 8))
def test_split_depends_on_key_only(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys + keys], "trip_id long").repartition(parts)
    flags = df.select("trip_id", is_train().alias("t")).distinct().collect()
    assert len(flags) == len(set(keys))


@settings(max_examples=50, deadline=None)
@given(
    st.floats(-89.9, 89.9), st.floats(-180, 180), st.floats(-89.9, 89.9), st.floats(-180, 180),
    st.floats(-89.9, 89.9), st.floats(-180, 180),
)
def test_distance_is_a_metric(a, b, c, d, e, f):
    ab = geodesic_km([a], [b], [c], [d])[0]
    ba = geodesic_km([c], [d], [a], [b])[0]
    aa = geodesic_km([a], [b], [a], [b])[0]
    cf = geodesic_km([c], [d], [e], [f])[0]
    af = geodesic_km([a], [b], [e], [f])[0]
    assert abs(ab - ba) <= 1e-9 * max(1.0, ab)
    assert aa == 0.0
    assert 0 <= ab <= 20003.932
    assert af <= ab + cf + 1e-6
    assert np.isfinite(ab)


def test_split_sides_are_disjoint_and_complete(spark, sf001):
    df = spark.read.parquet(f"{sf001}/trip_history.parquet")
    sides = df.select(is_train().alias("t")).groupBy("t").count().collect()
    assert sum(r["count"] for r in sides) == df.count()
    assert {r.t for r in sides} == {True, False}
    share = {r.t: r["count"] for r in sides}[True] / df.count()
    assert 0.65 < share < 0.75


# Made-up station names with characters a CSV writer can mangle.
NAME = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tÜ✓\\\'')), max_size=10))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAME, NAME, st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))), min_size=1, max_size=15))
def test_csv_sink_round_trips_any_text(spark, scratch_dir, rows):
    import os
    import uuid

    from velocast.sources.csv_files import read_trips_csv, write_trips_csv

    schema = "i int, start_station_name string, end_station_name string, x double"
    df = spark.createDataFrame([(i, a, b, x) for i, (a, b, x) in enumerate(rows)], schema)
    out = os.path.join(scratch_dir, uuid.uuid4().hex)
    write_trips_csv(df, out)
    back = sorted(tuple(r) for r in read_trips_csv(spark, out, df.schema).collect())
    assert back == sorted(tuple(r) for r in df.collect())
