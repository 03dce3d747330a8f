"""Backtests, tuning and model renewal: what may influence what, and figures against plain ones."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast import queries as q
from velocast.plans.modeling import model_features
from velocast.plans.preparation import fit_from_counts, fit_preparation, preparation_counts, preparation_stages, with_distance
from velocast.sources.tables import read_trips


@pytest.fixture(scope="module")
def history(spark, data_root):
    return read_trips(spark, os.path.join(data_root, "sf0.001", "trip_history.parquet"))


def _state(model):
    return [{p.name: s.getOrDefault(p) for p in s.params if s.isDefined(p)} for s in preparation_stages(model)]


def test_monthly_counts_add_up_to_the_state_of_all_rows(history):
    month = F.trunc(F.col("start_time").cast("date"), "month")
    counts = preparation_counts(history, month.alias("month"))
    early = history.where(month < "2023-07-01")
    assert _state(fit_from_counts(counts.where("month < '2023-07-01'"))) == _state(fit_preparation(early))
    assert _state(fit_from_counts(counts)) == _state(fit_preparation(history))


def test_preparations_share_the_distance_of_a_table(history):
    state, once = fit_preparation(history), with_distance(history).persist()
    shared, own = state.transform(once), state.transform(history)
    assert "EvalPython" not in shared._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    columns = ["trip_id", *model_features(own.schema)]
    assert shared.select(columns).exceptAll(own.select(columns)).isEmpty() and shared.count() == own.count()


def test_the_main_job_beats_the_training_mean(spark, sf001):
    job = q.run_duration_job(spark, sf001)
    assert job.metrics["r2"] > 0


def test_the_main_job_runs_from_csv_to_csv(spark, sf0001):
    scored = q.predict_from_csv_exports(spark, sf0001)
    batch = read_trips(spark, os.path.join(sf0001, "trip_batch.parquet"))
    assert scored.drop("prediction").exceptAll(batch).count() == 0 and scored.count() == batch.count()
    found = np.array([r.prediction for r in scored.select("prediction").collect()], float)
    assert 0.5 < np.isfinite(found).mean() < 1 and np.nanstd(found) > 0


def test_errors_by_segment_add_up(spark, sf0001):
    rows = q.model_error_by_segment(spark, sf0001).toPandas()
    held_out = q.gbt_regression(spark, sf0001).toPandas()
    sums = rows.assign(sse=rows["n_test"] * rows["rmse"] ** 2, said=rows["n_test"] * rows["mean_prediction"]).groupby("column_name")[["n_test", "sse", "said"]].sum()
    off = held_out["duration_sec"] - held_out["prediction"]
    assert len(sums) == 5 and (sums["n_test"] == len(held_out)).all()
    assert np.allclose(sums["sse"], (off**2).sum()) and np.allclose(sums["said"], held_out["prediction"].sum())
