"""The preparation pipeline against an independent SQL chain of the same steps."""

import os

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck
from velocast import queries as q
from velocast.functions.geodesic import geodesic_km
from velocast.operators.projection import numeric_feature_columns
from velocast.plans.preparation import fit_preparation, prepare_features
from velocast.schema import TRIP_SCHEMA


def preparation_sql(state: str, target: str, drop_label: bool) -> str:
    """DuckDB chain: state fitted on ``state`` (all rows), applied to ``target``."""
    label = "EXCLUDE (duration_sec)" if drop_label else ""
    parts = []
    for t in ("start_time", "end_time"):
        parts += [
            f"CAST(hour({t}) AS INTEGER) AS {t}_hour", f"CAST(year({t}) AS INTEGER) AS {t}_year",
            f"CAST(month({t}) AS INTEGER) AS {t}_month", f"CAST(dayofmonth({t}) AS INTEGER) AS {t}_day_in_week",
        ]
    for t in ("start_time", "end_time"):
        h = f"hour({t})"
        parts += [
            f"CASE WHEN {h} >= 6 AND {h} < 12 THEN 1 ELSE 0 END AS {t}_is_morning",
            f"CASE WHEN {h} >= 12 AND {h} < 18 THEN 1 ELSE 0 END AS {t}_is_noon",
            f"CASE WHEN {h} >= 18 AND {h} < 22 THEN 1 ELSE 0 END AS {t}_is_evening",
            f"CASE WHEN {h} >= 22 OR {h} < 6 THEN 1 ELSE 0 END AS {t}_is_night",
        ]
    derived = ",\n       ".join(parts)
    return f"""
WITH m AS (SELECT CAST(trunc(avg(member_birth_year)) AS INTEGER) AS m FROM {state}),
s_aged AS (
    SELECT member_gender, user_type,
           year(start_time) - coalesce(member_birth_year, (SELECT m FROM m)) AS age
    FROM {state} WHERE member_gender IS NOT NULL),
g AS (SELECT member_gender AS label,
             CAST(row_number() OVER (ORDER BY count(*) DESC, member_gender) - 1 AS DOUBLE) AS idx
      FROM s_aged GROUP BY member_gender),
u AS (SELECT user_type AS label,
             CAST(row_number() OVER (ORDER BY count(*) DESC, user_type) - 1 AS DOUBLE) AS idx
      FROM s_aged WHERE age < 110 AND user_type IS NOT NULL GROUP BY user_type),
t1 AS (
    SELECT * {label} REPLACE (coalesce(member_birth_year, (SELECT m FROM m)) AS member_birth_year),
       {derived}
    FROM {target}),
t2 AS (SELECT *, CAST(start_time_year - member_birth_year AS INTEGER) AS age FROM t1),
t3 AS (SELECT *,
       CASE WHEN age < 18 THEN 1 ELSE 0 END AS is_child,
       CASE WHEN age >= 18 AND age < 40 THEN 1 ELSE 0 END AS is_young,
       CASE WHEN age >= 40 AND age < 60 THEN 1 ELSE 0 END AS is_middle,
       CASE WHEN age >= 60 THEN 1 ELSE 0 END AS is_old
   FROM t2 WHERE member_gender IS NOT NULL)
SELECT t3.*, g.idx AS member_gender_number, u.idx AS user_type_number
FROM t3 JOIN g ON t3.member_gender = g.label JOIN u ON t3.user_type = u.label
WHERE t3.age < 110
"""


def _compare(spark_df, expected):
    cols = [c for c in spark_df.columns if c != "station_distance"]
    assert cols == [c for c in expected.columns]
    assert_same_rows(spark_df.select(*cols), expected, rel=0)
    rows = spark_df.select(
        "start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude",
        "station_distance",
    ).toPandas()
    km = geodesic_km(*[rows[c].to_numpy(float) for c in rows.columns[:4]]).astype(np.float32)
    got = rows["station_distance"].to_numpy(float)
    assert np.array_equal(np.isnan(km), np.isnan(got))
    ok = ~np.isnan(got)
    assert np.allclose(got[ok], km[ok].astype(float), rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_prepare_features_matches_sql_chain(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    out = q.prepare_features(spark, data_dir)
    expected = duck(preparation_sql("trip_history", "trip_history", False), data_dir)
    _compare(out, expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scoring_batch_reuses_history_state(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    out = q.prepare_scoring_batch(spark, data_dir)
    _compare(out, duck(preparation_sql("trip_history", "trip_batch", True), data_dir))
    refit = q.prepare_batch_refit(spark, data_dir)
    _compare(refit, duck(preparation_sql("trip_batch", "trip_batch", True), data_dir))


def test_state_is_fitted_once_and_reused(spark, sf0001):
    rows = [
        (1, "Subscriber", "Male"), (2, "Subscriber", "Male"), (3, "Customer", "Female"), (4, "Subscriber", "Female"),
    ]
    base = spark.read.schema(TRIP_SCHEMA).parquet(os.path.join(sf0001, "trip_history.parquet"))
    template = base.where("end_time IS NOT NULL AND member_birth_year IS NOT NULL").limit(1).collect()[0].asDict()
    hist = spark.createDataFrame([{**template, "trip_id": i, "user_type": u, "member_gender": g} for i, u, g in rows], TRIP_SCHEMA)
    batch = spark.createDataFrame(
        [{**template, "trip_id": 10 + i, "user_type": u, "member_gender": "Male"} for i, u in enumerate(["Customer"] * 3 + ["Subscriber"])],
        TRIP_SCHEMA,
    )
    model = fit_preparation(hist)
    scored = {r.trip_id: r.user_type_number for r in model.transform(batch.drop("duration_sec")).collect()}
    assert scored[13] == 0.0 and scored[10] == 1.0  # Subscriber keeps its history index
    refit = {r.trip_id: r.user_type_number for r in prepare_features(batch).collect()}
    assert refit[10] == 0.0 and refit[13] == 1.0


def test_prepared_schema_has_23_features(spark, sf0001):
    schema = q.prepare_features(spark, sf0001).schema
    feats = numeric_feature_columns(schema)
    assert feats == [r.column_name for r in q.select_numeric_features(spark, sf0001).orderBy("position").collect()]
    assert len(feats) == 23 and feats[-3:] == ["member_gender_number", "station_distance", "user_type_number"]
    assert schema["station_distance"].dataType.simpleString() == "float"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_two_pass_fit_equals_pipeline_fit(spark, data_root, dataset):
    from velocast.plans.preparation import preparation_pipeline, preparation_stages
    from velocast.plans.stages import LabelIndexerModel, MeanImputerModel

    df = spark.read.schema(TRIP_SCHEMA).parquet(os.path.join(data_root, dataset, "trip_history.parquet"))
    fast, plain = preparation_stages(fit_preparation(df)), preparation_pipeline().fit(df).stages
    assert [type(s) for s in fast] == [type(s) for s in plain]
    for a, b in zip(fast, plain):
        if isinstance(a, MeanImputerModel):
            assert a.getMean() == b.getMean()
        if isinstance(a, LabelIndexerModel):
            assert a.getLabels() == b.getLabels()
