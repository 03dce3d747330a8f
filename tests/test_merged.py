"""Merging trip sources: precedence, repeated merges, and trips that change their month."""

import datetime as dt
import os

import pytest
from velocast.schema import TRIP_SCHEMA
from velocast.sources.merged import merge_sources, merge_trips, read_merged

SOURCES = ["weak", "middle", "strong"]


def _trips(spark, *rows):
    """Trips made up for the test: id, start time and duration; all else is null."""
    return spark.createDataFrame([(i, sec, start, *[None] * 14) for i, start, sec in rows], TRIP_SCHEMA)


def _content(spark, path):
    return {r.trip_id: (r.start_month, r.duration_sec, r.source) for r in read_merged(spark, path).collect()}


def _merges(spark, path):
    return spark.read.parquet(f"{path}-months").count()


def test_stronger_sources_win_and_repeats_change_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "trips")
    may, june = dt.datetime(2023, 5, 31, 23, 59), dt.datetime(2023, 6, 1)
    month = lambda t: t.date().replace(day=1)
    assert read_merged(spark, path).count() == 0
    middle = _trips(spark, (1, may, 10), (2, may, 20), (3, None, 30), (None, may, 99), (2, may, 21))
    merge_trips(spark, path, middle, "middle", SOURCES, ["duration_sec"])
    expected = {1: (month(may), 10, "middle"), 2: (month(may), 20, "middle"), 3: (None, 30, "middle")}
    assert _content(spark, path) == expected

    strong, weak = _trips(spark, (2, june, 22), (3, june, 33)), _trips(spark, (1, june, 11), (4, june, 44))
    merge_trips(spark, path, strong, "strong", SOURCES)
    merge_trips(spark, path, weak, "weak", SOURCES)
    expected |= {2: (month(june), 22, "strong"), 3: (month(june), 33, "strong"), 4: (month(june), 44, "weak")}
    assert _content(spark, path) == expected

    written = _merges(spark, path)
    for trips, name in ((weak, "weak"), (strong, "strong"), (middle, "middle")):
        merge_trips(spark, path, trips, name, SOURCES, ["duration_sec"])
    assert _content(spark, path) == expected and _merges(spark, path) == written

    merge_trips(spark, path, _trips(spark, (4, may, 45)), "weak", SOURCES)  # the source corrects itself
    assert _content(spark, path) == expected | {4: (month(may), 45, "weak")}


def test_several_sources_merge_at_once_as_they_do_in_turn(spark, scratch_dir):
    """Each month is written once, however many sources have trips in it."""
    may, june = dt.datetime(2023, 5, 1), dt.datetime(2023, 6, 1)
    weak = _trips(spark, (1, may, 10), (2, may, 20), (3, may, 30), (3, may, 31))
    middle = _trips(spark, (2, june, 22), (2, may, 21), (None, may, 99), (4, None, 40))
    strong = _trips(spark, (1, june, 12), (5, june, 50))
    sources = {"strong": (strong, []), "weak": (weak, ["duration_sec"]), "middle": (middle, ["duration_sec"])}
    once, in_turn = os.path.join(scratch_dir, "once"), os.path.join(scratch_dir, "in_turn")
    for path in (once, in_turn):  # what both tables have before
        merge_trips(spark, path, _trips(spark, (3, june, 33), (5, may, 55)), "middle", SOURCES)
    merge_sources(spark, once, sources, SOURCES)
    for name in SOURCES:
        merge_trips(spark, in_turn, sources[name][0], name, SOURCES, sources[name][1])
    assert _content(spark, once) == _content(spark, in_turn)
    assert _content(spark, once)[2] == (may.date(), 21, "middle") and len(_content(spark, once)) == 5
    merges = spark.read.parquet(f"{once}-months")
    assert merges.select("merge").distinct().count() == 2

    written = _merges(spark, once)
    merge_sources(spark, once, sources, SOURCES)
    assert _merges(spark, once) == written


def test_an_unfinished_merge_is_not_seen(spark, scratch_dir):
    path = os.path.join(scratch_dir, "trips")
    merge_trips(spark, path, _trips(spark, (1, dt.datetime(2023, 5, 1), 10)), "weak", SOURCES)
    before = _content(spark, path)
    # What a merge leaves that ended before it listed its months.
    left = read_merged(spark, path).selectExpr("* EXCEPT (duration_sec)", "99 AS duration_sec", "'zzz' AS merge")
    left.write.mode("append").partitionBy("merge", "start_month").parquet(path)
    assert _content(spark, path) == before
