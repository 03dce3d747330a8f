"""Raw export parsing, quarantine, type inference, the CSV sink and the export loader."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from velocast.schema import TRIP_COLUMNS, TRIP_SCHEMA
from velocast.sources import csv_lines, exports
from velocast.sources.csv_files import read_trips_csv, write_trips_csv

INT_TYPES = {"trip_id": 64, "duration_sec": 32, "start_station_id": 32, "end_station_id": 32, "bike_id": 32, "member_birth_year": 32}
DOUBLES = {"start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"}
TIMES = {"start_time", "end_time"}
DOUBLE_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")


def split_fields(text):
    """Plain state-machine CSV split; None when quoting is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append(("q", "".join(buf)))
        else:
            k = text.find(",", i)
            end = n if k < 0 else k
            raw = text[i:end]
            if '"' in raw:
                return None
            fields.append(("u", raw))
            i = end
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append(("u", ""))
            return fields


def parse_value(name, v):
    """(ok, value) for one non-null field text."""
    if name in INT_TYPES:
        t = v[:-len(m.group(0))] if name == "member_birth_year" and (m := re.search(r"\.0+$", v)) else v
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return False, None
        x = int(t)
        bits = INT_TYPES[name]
        return (-(2 ** (bits - 1)) <= x < 2 ** (bits - 1)), x
    if name in DOUBLES:
        return (bool(DOUBLE_RE.match(v)), float(v) if DOUBLE_RE.match(v) else None)
    if name in TIMES:
        if not TS_RE.match(v):
            return False, None
        base, _, frac = v.partition(".")
        try:
            t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
        return True, t.replace(microsecond=int((frac + "000000")[:6]) if frac else 0)
    return True, v


def classify(line_no, line):
    text = line[1:] if line_no == 1 and line.startswith("﻿") else line
    text = text.rstrip("\r")
    if text.strip() == "":
        return "blank", None
    fields = split_fields(text)
    if fields is None or len(fields) != 17:
        return "field_count", None
    values = [None if v == "" else v for _, v in fields]
    if [v or "" for v in values] == TRIP_COLUMNS:
        return "header", None
    out = []
    for name, v in zip(TRIP_COLUMNS, values):
        if v is None:
            out.append(None)
            continue
        ok, x = parse_value(name, v)
        if not ok:
            return "bad_value", None
        out.append(x)
    return "good", out


def brute_force(lines):
    good, bad = [], []
    for r in lines:
        status, values = classify(r.line_no, r.line)
        if status == "good":
            good.append((r.file_name, r.line_no, *values))
        elif status in ("field_count", "bad_value"):
            bad.append((r.file_name, r.line_no, r.line, status))
    return good, bad


@pytest.fixture(scope="module")
def lines_by_dataset(spark, data_root):
    out = {}
    for ds in ("sf0.01", "odd"):
        df = spark.read.parquet(os.path.join(data_root, ds, "trip_export_lines.parquet"))
        out[ds] = (df, df.collect())
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scan_and_rejects_match_brute_force(lines_by_dataset, dataset):
    df, rows = lines_by_dataset[dataset]
    good, bad = brute_force(rows)
    assert_same_rows(csv_lines.scan_export_lines(df), good, rel=0)
    assert_same_rows(csv_lines.rejected_export_lines(df), bad, rel=0)
    non_blank = [r for r in rows if classify(r.line_no, r.line)[0] not in ("blank", "header")]
    assert len(good) + len(bad) == len(non_blank)


# Made-up export lines for the tokenizer's edge cases.
EDGE_LINES = [
    (1, "﻿trip_id,duration_sec,start_time,end_time,start_station_id,start_station_name,start_station_latitude,"
        "start_station_longitude,end_station_id,end_station_name,end_station_latitude,end_station_longitude,bike_id,"
        "user_type,member_birth_year,member_gender,bike_share_for_all_trip\r", "header"),
    (2, '1,60,2023-01-01 00:00:00,2023-01-01 00:01:00.123456,1,"A, ""quoted"" name",1.5,2,,"",,,3,Subscriber,1984.0,,No\r\r', "good"),
    (3, "", "blank"),
    (4, '1,60,2023-02-30 00:00:00,,,,,,,,,,3,,,,', "bad_value"),
    (5, '1,60,2023-01-01 00:00:00,,,"unterminated,,,,,,,,,,,,,,', "field_count"),
    (6, '1,n/a,2023-01-01 00:00:00,,,,,,,,,,3,,,,', "bad_value"),
    (7, '1,60,2023-01-01 00:00:00,,,,,,,,,,3,,,,,', "field_count"),
    (8, '99999999999,60,2023-01-01 00:00:00,,,,,,,,,,3,,,,', "good"),
    (9, '1,99999999999,2023-01-01 00:00:00,,,,,,,,,,3,,,,', "bad_value"),
    (10, ',60,2023-01-01 00:00:00,,,,,,,,,,3,,,,', "good"),
]


def test_edge_lines(spark):
    df = spark.createDataFrame([("f.csv", n, line) for n, line, _ in EDGE_LINES], "file_name string, line_no bigint, line string")
    status = {r.line_no: r.status for r in csv_lines.classify_lines(df).collect()}
    assert status == {n: s for n, _, s in EDGE_LINES}
    good = {r.line_no: r for r in csv_lines.scan_export_lines(df).collect()}
    row = good[2]
    assert row.start_station_name == 'A, "quoted" name'
    assert row.end_station_id is None and row.end_station_name is None
    assert row.member_birth_year == 1984 and row.member_gender is None
    assert row.end_time == dt.datetime(2023, 1, 1, 0, 1, 0, 123456)
    assert good[8].trip_id == 99999999999


def brute_force_types(rows):
    """Per (file, column): first of int, bigint, double, timestamp parsing every value."""
    values = {}
    for r in rows:
        text = r.line[1:] if r.line_no == 1 and r.line.startswith("\ufeff") else r.line
        text = text.rstrip("\r")
        if text.strip() == "":
            continue
        fields = split_fields(text)
        if fields is None or len(fields) != 17:
            continue
        vals = [None if v == "" else v for _, v in fields]
        if [v or "" for v in vals] == TRIP_COLUMNS:
            continue
        for name, v in zip(TRIP_COLUMNS, vals):
            values.setdefault((r.file_name, name), [])
            if v is not None:
                values[(r.file_name, name)].append(v)

    def fits(kind, v):
        if kind in ("int", "bigint"):
            bits = 32 if kind == "int" else 64
            return bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)
        if kind == "double":
            return bool(DOUBLE_RE.match(v))
        return parse_value("start_time", v)[0]

    out = {}
    for key, vs in values.items():
        out[key] = next((k for k in ("int", "bigint", "double", "timestamp") if vs and all(fits(k, v) for v in vs)), "string")
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_infer_schema(spark, lines_by_dataset, dataset):
    df, rows = lines_by_dataset[dataset]
    inferred = {(r.file_name, r.column_name): r.inferred_type for r in csv_lines.infer_export_schema(df).collect()}
    assert inferred == brute_force_types(rows)


def test_infer_schema_made_up_lines(spark):
    made_up = spark.createDataFrame(
        [("a.csv", 2, "1,60,2023-01-01 00:00:00,,,,1.5,,,,,,3,X,1984.0,,No"),
         ("a.csv", 3, "2,n/a,2023-01-01 00:00:00,,,,2,,,,,,3,Y,1984,,No")],
        "file_name string, line_no bigint, line string",
    )
    got = {r.column_name: r.inferred_type for r in csv_lines.infer_export_schema(made_up).collect()}
    assert got["trip_id"] == "int" and got["duration_sec"] == "string"
    assert got["member_birth_year"] == "double" and got["start_station_latitude"] == "double"
    assert got["end_station_id"] == "string"  # every value empty


def test_csv_sink_round_trip_is_exact(spark, sf001, scratch_dir):
    batch = spark.read.schema(TRIP_SCHEMA).parquet(os.path.join(sf001, "trip_batch.parquet"))
    # Made-up rows with values a CSV writer can easily damage.
    tricky = spark.createDataFrame(
        [(1, 5, dt.datetime(2024, 1, 1, 0, 0, 0, 1), None, None, "", 0.1 + 0.2, -0.0, None, '  "a",b  ', None, None,
          1, "Customer ", None, "", "Yes"),
         (2, 5, dt.datetime(2024, 1, 1), None, None, "line\nbreak", 1e-300, 1.7976931348623157e308, None, "Ünïcødé ✓",
          None, None, 1, None, None, None, None)],
        TRIP_SCHEMA,
    )
    data = batch.unionByName(tricky)
    out = os.path.join(scratch_dir, "sink")
    write_trips_csv(data, out)
    back = read_trips_csv(spark, out, TRIP_SCHEMA)
    assert_same_rows(back, data, rel=0)
    with pytest.raises(Exception):
        write_trips_csv(data, out)
    write_trips_csv(data.limit(3), out, mode="overwrite")
    assert read_trips_csv(spark, out, TRIP_SCHEMA).count() == 3


def test_export_load_reruns_replace_rows(spark, lines_by_dataset, scratch_dir):
    df, rows = lines_by_dataset["sf0.01"]
    trips, quarantine = os.path.join(scratch_dir, "trips"), os.path.join(scratch_dir, "quarantine")
    first_file = sorted({r.file_name for r in rows})[0]
    exports.load_trip_exports(df.where(F.col("file_name") == first_file), trips, quarantine)
    exports.load_trip_exports(df, trips, quarantine)
    exports.load_trip_exports(df, trips, quarantine)
    table = exports.read_trip_table(spark, trips)
    expected = csv_lines.scan_export_lines(df).withColumn(
        "start_month", F.trunc(F.col("start_time").cast("date"), "month")
    ).select(*exports.TRIP_TABLE_COLUMNS)
    assert_same_rows(table, expected, rel=0)
    assert exports.read_quarantine(spark, quarantine).count() == csv_lines.rejected_export_lines(df).count()


def test_csv_read_can_infer_types(spark, sf0001, scratch_dir):
    batch = spark.read.schema(TRIP_SCHEMA).parquet(os.path.join(sf0001, "trip_batch.parquet"))
    out = os.path.join(scratch_dir, "inferred")
    write_trips_csv(batch, out)
    inferred = read_trips_csv(spark, out)
    types = dict(inferred.dtypes)
    assert types["trip_id"] in ("int", "bigint") and types["duration_sec"] == "int"
    assert types["start_station_latitude"] == "double" and types["user_type"] == "string"
    assert types["start_time"].startswith("timestamp")
    assert inferred.count() == batch.count()


def test_reload_replaces_all_that_a_file_wrote(spark, scratch_dir):
    """A corrected file moves a trip to another month and repairs a bad line (made-up lines)."""
    header = ",".join(TRIP_COLUMNS)

    def trip(trip_id, month, gender="Male"):
        fields = [""] * len(TRIP_COLUMNS)
        values = {"trip_id": trip_id, "duration_sec": 60, "start_time": f"2023-{month}-01 08:00:00.0000", "bike_id": 1}
        for name, value in {**values, "end_time": f"2023-{month}-01 08:01:00.0000", "member_gender": gender}.items():
            fields[TRIP_COLUMNS.index(name)] = str(value)
        return ",".join(fields)

    def load(lines):
        rows = [("a.csv", i + 1, line) for i, line in enumerate([header, *lines])]
        exports.load_trip_exports(spark.createDataFrame(rows, "file_name string, line_no long, line string"), trips, bad)
        found = exports.read_trip_table(spark, trips).collect()
        return {(r.trip_id, r.start_time.month) for r in found}, len(found), exports.read_quarantine(spark, bad).count()

    trips, bad = f"{scratch_dir}/trips", f"{scratch_dir}/quarantine"
    assert load([trip(1, "01"), "damaged,line"]) == ({(1, 1)}, 1, 1)
    assert load([trip(1, "02"), trip(2, "01")]) == ({(1, 2), (2, 1)}, 2, 0)


def test_header_only_file_has_string_columns(spark):
    rows = [("empty.csv", 1, ",".join(TRIP_COLUMNS))]
    found = csv_lines.infer_export_schema(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert [(r.column_name, r.inferred_type) for r in found.collect()] == [(c, "string") for c in TRIP_COLUMNS]
