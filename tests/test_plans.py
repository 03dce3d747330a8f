"""Physical plans: vectorised Python only, no needless shuffles, pushdown and pruning."""

import os
import re

from velocast import queries as q
from velocast.plans import jobs
from velocast.sources.tables import read_trips


def _plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_preparation_uses_arrow_batches_and_no_shuffle(spark, sf0001):
    plan = _plan(q.prepare_features(spark, sf0001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
    assert "Exchange" not in plan
    assert "IsNotNull(member_gender)" in plan


def test_masked_scoring_has_no_shuffle_and_reads_only_needed_columns(spark, sf0001):
    model = jobs.load_or_train_duration_model(spark, os.path.join(sf0001, "trip_history.parquet"))
    df = jobs.score_with_saved_model(model, read_trips(spark, os.path.join(sf0001, "trip_batch.parquet")))
    plan = _plan(df)
    assert "Exchange" not in plan and "BroadcastHashJoin" not in plan
    for unused in ("bike_id", "start_station_name", "duration_sec", "bike_share_for_all_trip"):
        assert f"{unused}:" not in plan.split("ReadSchema: ")[1].split("\n")[0]


def test_statistics_are_single_aggregations(spark, sf0001):
    for df in (q.describe_profile(spark, sf0001), q.column_mean(spark, sf0001), q.frequency_index(spark, sf0001)):
        plan = _plan(df)
        nodes = re.findall(r"^\(\d+\) (\w*Aggregate)", plan, flags=re.M)
        assert len(nodes) >= 2  # partial and final
    exchanges = re.findall(r"^\(\d+\) Exchange", _plan(q.station_pair_distances(spark, sf0001)), flags=re.M)
    assert len(exchanges) == 1


def test_export_parsing_is_narrow(spark, sf0001):
    for df in (q.csv_scan(spark, sf0001), q.csv_scan_rejects(spark, sf0001)):
        assert "Exchange" not in _plan(df)
