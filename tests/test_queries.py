"""Queries without reference SQL, checked against brute-force computations."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from velocast import queries as q
from velocast.functions.geodesic import geodesic_km
from velocast.operators.projection import numeric_feature_columns
from velocast.operators.split import is_train
from velocast.schema import END_TIME_FEATURES


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_station_pair_distances(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    out = q.station_pair_distances(spark, data_dir).toPandas()
    expected = duck(
        """SELECT start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude,
                  count(*) AS trips
           FROM trip_history
           WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
             AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
           GROUP BY ALL""",
        data_dir,
    )
    assert_same_rows(out.drop(columns=["distance_km"]), expected, rel=0)
    km = geodesic_km(*[out[c].to_numpy(float) for c in out.columns[:4]])
    got = out["distance_km"].to_numpy(float)
    assert np.array_equal(np.isnan(km), np.isnan(got))
    assert np.allclose(got[~np.isnan(got)], km[~np.isnan(km)], rtol=1e-12, atol=0)


def test_station_distance_per_trip(spark, sf001):
    out = q.station_distance(spark, sf001).toPandas()
    raw = duck("SELECT trip_id, start_station_latitude, start_station_longitude, end_station_latitude, "
               "end_station_longitude FROM trip_history", sf001)
    merged = raw.drop_duplicates("trip_id").merge(out.drop_duplicates("trip_id"), on="trip_id")
    assert len(out) == len(raw)
    km = geodesic_km(*[merged[c].to_numpy(float) for c in raw.columns[1:]]).astype(np.float32)
    got = merged["station_distance"].to_numpy(np.float32)
    assert np.array_equal(np.isnan(km), np.isnan(got))
    assert np.array_equal(km[~np.isnan(km)], got[~np.isnan(got)])


def test_target_correlation_matches_numpy(spark, sf001):
    prepared = q.prepare_features(spark, sf001)
    features = numeric_feature_columns(prepared.schema)
    pdf = prepared.select("duration_sec", *features).toPandas().astype(float)
    got = {r.column_name: r.correlation for r in q.target_correlation(spark, sf001).collect()}
    assert list(got) == features
    for c in features:
        pair = pdf[["duration_sec", c]].dropna()
        x, y = pair[c].to_numpy(), pair["duration_sec"].to_numpy()
        if len(pair) < 2 or x.std() == 0 or y.std() == 0:
            assert got[c] is None
        else:
            assert abs(got[c] - np.corrcoef(x, y)[0, 1]) < 1e-9


def test_prediction_preview_takes_smallest_held_out_trips(spark, sf001):
    out = q.prediction_preview(spark, sf001).collect()
    assembled = q.assemble_features(spark, sf001).where(~is_train())
    expected = [r.trip_id for r in assembled.orderBy("trip_id").limit(5).collect()]
    assert [r.trip_id for r in out] == expected
    assert all(len(r.features) == 23 and r.prediction is not None for r in out)


def test_leak_free_model_has_17_features(spark, sf001):
    row = q.gbt_without_end_features(spark, sf001).first()
    full = q.train_evaluate_gbt(spark, sf001).first()
    prepared = q.prepare_features(spark, sf001)
    kept = [c for c in numeric_feature_columns(prepared.schema) if c not in END_TIME_FEATURES]
    assert len(kept) == 17
    complete = prepared.where(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in kept)))
    assert row.n_train + row.n_test == complete.count()
    # With the end-time features the model beats the mean; without them, held-out variance
    # is dominated by multi-day trips and R2 sits near zero.
    assert full.r2 > 0 and row.rmse > full.rmse
    test = complete.where(~is_train()).select("duration_sec").toPandas()["duration_sec"].to_numpy(float)
    sst = ((test - test.mean()) ** 2).sum()
    assert np.isclose(row.r2, 1 - row.n_test * row.rmse**2 / sst, rtol=1e-9)


def test_batch_evaluation_counts_every_row(spark, sf001):
    row = q.evaluate_batch_predictions(spark, sf001).first()
    batch = spark.read.parquet(os.path.join(sf001, "trip_batch.parquet"))
    assert row.n_scored + row.n_unscored == batch.count()
    assert row.n_scored > 0 and row.rmse > 0
    job = q.predict_trip_durations(spark, sf001).toPandas()
    scored = job[job["prediction"].notna()]
    err = scored["duration_sec"].to_numpy(float) - scored["prediction"].to_numpy(float)
    assert row.n_scored == len(scored)
    assert np.isclose(row.rmse, np.sqrt((err**2).mean()), rtol=1e-9)
