"""Duration models: exact least squares, tree properties, persistence and masked scoring."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast import queries as q
from velocast.operators.alignment import attach_predictions
from velocast.plans import jobs, store
from velocast.plans.modeling import PREDICTION, features_as_array, fit_regressor, regressor, training_table
from velocast.sources.tables import read_trips


@pytest.fixture(scope="module")
def assembled(spark, sf001):
    return jobs.assembled_history(read_trips(spark, os.path.join(sf001, "trip_history.parquet"))).persist()


def _arrays(df):
    pdf = df.select("trip_id", "duration_sec", features_as_array().alias("f"), "is_train").toPandas()
    x = np.vstack(pdf["f"].to_numpy())
    return pdf, x, pdf["duration_sec"].to_numpy(float)


def test_linear_predictions_equal_least_squares(spark, assembled):
    pdf, x, y = _arrays(assembled)
    train = pdf["is_train"].to_numpy()
    design = np.hstack([np.ones((x.shape[0], 1)), x])
    coef, *_ = np.linalg.lstsq(design[train], y[train], rcond=None)
    expected = dict(zip(pdf["trip_id"][~train], design[~train] @ coef))
    got = jobs.held_out_predictions(assembled, "linear").collect()
    assert len(got) == int((~train).sum())
    worst = max(abs(r.prediction - expected[r.trip_id]) for r in got)
    assert worst < 1e-4 * max(1.0, float(np.abs(y).max()))


@pytest.mark.parametrize("kind", ["decision_tree", "random_forest", "gbt"])
def test_tree_models_beat_the_mean_and_stay_in_range(spark, assembled, kind):
    preds = jobs.held_out_predictions(assembled, kind).toPandas()
    train_y = assembled.where("is_train").select("duration_sec").toPandas()["duration_sec"]
    y, p = preds["duration_sec"].to_numpy(float), preds[PREDICTION].to_numpy(float)
    assert np.mean((y - p) ** 2) < np.mean((y - train_y.mean()) ** 2)
    if kind != "gbt":
        assert p.min() >= train_y.min() - 1e-6 and p.max() <= train_y.max() + 1e-6
    if kind == "decision_tree":
        assert len(np.unique(p)) <= 32


def test_split_metrics_agree(spark, assembled):
    m = jobs.split_metrics(assembled).first()
    preds = jobs.held_out_predictions(assembled, "gbt").toPandas()
    y, p = preds["duration_sec"].to_numpy(float), preds[PREDICTION].to_numpy(float)
    sse, sst = ((y - p) ** 2).sum(), ((y - y.mean()) ** 2).sum()
    assert m.n_test == len(y) and m.n_train + m.n_test == assembled.count()
    assert np.isclose(m.rmse, np.sqrt(sse / len(y)), rtol=1e-9)
    assert np.isclose(m.r2, 1 - sse / sst, rtol=1e-9) and m.r2 > 0


def test_compare_regressors_reports_rmse_for_all(spark, assembled):
    rows = {r.model: r for r in jobs.compare_regressors(assembled).collect()}
    assert set(rows) == {"linear", "decision_tree", "random_forest", "gbt"}
    y = assembled.where(~F.col("is_train")).select("duration_sec").toPandas()["duration_sec"].to_numpy(float)
    sst = ((y - y.mean()) ** 2).sum()
    for r in rows.values():
        assert r.n_test == len(y)
        assert np.isclose(r.r2, 1 - r.n_test * r.rmse**2 / sst, rtol=1e-9)
    # Least squares extrapolates to outlying stations; the trees stay within the labels.
    assert all(rows[k].r2 > 0 for k in ("decision_tree", "random_forest", "gbt"))


def test_saved_model_scores_like_the_job_and_masks_like_a_filter(spark, sf001, scratch_dir):
    history = read_trips(spark, os.path.join(sf001, "trip_history.parquet"))
    batch = read_trips(spark, os.path.join(sf001, "trip_batch.parquet"))
    trained = jobs.train_duration_model(history)
    base = os.path.join(scratch_dir, "model")
    assert store.load_latest(spark, base) is None
    first = store.save_version(spark, trained.model, base)
    os.makedirs(os.path.join(base, "999999999999999-unfinished", "model"))  # an interrupted save
    assert store.latest_version(spark, base) == first
    loaded = store.load_latest(spark, base)
    masked = jobs.score_with_saved_model(loaded, batch)
    filtered = loaded.transform(batch.drop("duration_sec")).select("trip_id", PREDICTION)
    joined = attach_predictions(batch, filtered).select("trip_id", PREDICTION)
    a = sorted((r.trip_id, r.prediction) for r in masked.collect())
    b = sorted((r.trip_id, r.prediction) for r in joined.collect())
    assert len(a) == batch.count()
    assert [x[0] for x in a] == [x[0] for x in b]
    for (_, pa), (_, pb) in zip(a, b):
        assert (pa is None and pb is None) or abs(pa - pb) < 1e-9
    # A prediction does not depend on which other rows are in the batch.
    some = batch.where(F.col("trip_id") % 3 == 0)
    sub = dict((r.trip_id, r.prediction) for r in jobs.score_with_saved_model(loaded, some).collect())
    full = dict(a)
    assert all(full[k] == v for k, v in sub.items())


def test_main_job_output(spark, sf001):
    out = q.predict_trip_durations(spark, sf001)
    batch = read_trips(spark, os.path.join(sf001, "trip_batch.parquet"))
    assert out.columns == batch.columns + [PREDICTION]
    assert out.count() == batch.count()
    unscored = out.where(F.col(PREDICTION).isNull())
    # Rows without gender or user type never get a prediction.
    assert out.where("member_gender IS NULL AND prediction IS NOT NULL").count() == 0
    assert out.where("user_type IS NULL AND prediction IS NOT NULL").count() == 0
    assert unscored.count() < batch.count()
    again = q.score_batch_with_saved_model(spark, sf001)
    a = dict((r.trip_id, r.prediction) for r in out.select("trip_id", PREDICTION).collect())
    b = dict((r.trip_id, r.prediction) for r in again.collect())
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9 for k in a)


def test_feature_importance_ranks_every_feature(spark, sf0001):
    out = q.feature_importance(spark, sf0001).orderBy("position").collect()
    assert len(out) == 23
    assert abs(sum(r.importance for r in out) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in out) == list(range(1, 24))
    assert all(r.importance >= 0 for r in out)


def test_memory_is_left_to_the_learners(spark, assembled):
    """Training tables are kept on disk, and one serves several fits as well as a table of its own does."""
    train = assembled.where("is_train")
    with training_table(train) as table:
        level = table.storageLevel
        assert level.useDisk and not level.useMemory
        shared = [regressor(kind).fit(table).toDebugString.split("\n", 1)[1] for kind in ("decision_tree", "random_forest")]
    assert not table.storageLevel.useDisk
    assert shared == [fit_regressor(kind, train).toDebugString.split("\n", 1)[1] for kind in ("decision_tree", "random_forest")]
