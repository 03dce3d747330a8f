"""End-to-end duration jobs: train, evaluate, save, and score new trips.

The main job splits the history by a hash of the trip key *before* anything is fitted,
fits the birth-year mean and both label dictionaries on training rows only and reuses
them unchanged on every other row, and keeps each prediction on its own trip (a masked
score, never a positional match). The fitted preparation, assembler and regressor are saved together as one
``PipelineModel`` so later scoring runs, batch or streaming, never refit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators.evaluation import r2_column, regression_metrics, rmse_column
from velocast.operators.split import is_train, train_test_split
from velocast.plans import store
from velocast.plans.modeling import (
    FEATURES,
    PREDICTION,
    SEED,
    assemble,
    feature_assembler,
    features_as_array,
    fit_regressor,
    model_features,
    model_settings,
    prepared_once,
    regressor,
    score_keeping_rows,
    training_table,
)
from velocast.plans.preparation import fit_preparation
from velocast.schema import LABEL, TRIP_FIELDS, TRIP_KEY
from velocast.session import dataset_fingerprint, job_path
from velocast.sources.csv_files import read_trips_csv, write_trips_csv
from velocast.sources.tables import read_trips

SCORED_SCHEMA = T.StructType(TRIP_FIELDS + [T.StructField(PREDICTION, T.DoubleType())])
log = logging.getLogger(__name__)


@dataclass
class TrainedDurationModel:
    """Fitted preparation + assembler + regressor, and the features it uses."""

    model: PipelineModel
    features: list[str]


def train_duration_model(
    history: DataFrame,
    kind: str = "gbt",
    seed: int = SEED,
    train_percent: int = 70,
    include_end_time: bool = True,
) -> TrainedDurationModel:
    """Fits preparation state and a regressor on the training side of the history only."""
    train_raw, _ = train_test_split(history, TRIP_KEY, seed, train_percent)
    prep = fit_preparation(train_raw)
    prepared = prep.transform(train_raw)
    features = model_features(prepared.schema, include_end_time)
    assembler = feature_assembler(features)
    reg = fit_regressor(kind, assembler.transform(prepared), seed)
    return TrainedDurationModel(PipelineModel(stages=[*prep.stages, assembler, reg]), features)


def held_out_metrics(model: PipelineModel, history: DataFrame, seed: int = SEED, train_percent: int = 70) -> Row:
    """n, rmse and r2 on held-out history rows, prepared with the training state."""
    _, test_raw = train_test_split(history, TRIP_KEY, seed, train_percent)
    return regression_metrics(model.transform(test_raw), LABEL, PREDICTION).first()


def duration_model_path(spark: SparkSession, history_path: str) -> str:
    """Where the main job keeps the model versions fitted on a given history with these settings."""
    return job_path(spark, "models", "trip_duration", f"{dataset_fingerprint(spark, history_path)}-{model_settings()}")


def load_or_train_duration_model(spark: SparkSession, history_path: str) -> PipelineModel:
    """The newest saved model for this history; trained and saved first if there is none."""
    base = duration_model_path(spark, history_path)
    model = store.load_latest(spark, base)
    if model is None:
        history = read_trips(spark, history_path)
        trained = train_duration_model(history)
        model = store.load_version(
            store.save_version(spark, trained.model, base, held_out_metrics(trained.model, history))
        )
    return model


@dataclass
class DurationJobResult:
    scored: DataFrame
    metrics: Row
    model_path: str
    output_path: str


def predict_trip_durations_job(
    spark: SparkSession, history: DataFrame, batch: DataFrame, output_path: str, model_base: str, mode: str = "errorifexists"
) -> DurationJobResult:
    """Train on the history, report held-out error, save the model, score and write the batch.

    Both tables may come from any source. The scored batch (every batch row, unchanged, plus ``prediction``)
    is written as CSV with a header and microsecond timestamps under ``output_path`` with save ``mode``,
    and returned as read back from there. The model becomes a new version under ``model_base``.
    """
    trained = train_duration_model(history)
    metrics = held_out_metrics(trained.model, history)
    log.info("held-out n=%s rmse=%.3f r2=%.6f", metrics["n"], metrics["rmse"] or float("nan"), metrics["r2"] or float("nan"))
    model_path = store.save_version(spark, trained.model, model_base, metrics)
    scored = score_keeping_rows(store.load_version(model_path), batch)
    write_trips_csv(scored, output_path, mode)
    return DurationJobResult(read_trips_csv(spark, output_path, SCORED_SCHEMA), metrics, model_path, output_path)


def score_with_saved_model(model: PipelineModel, batch: DataFrame) -> DataFrame:
    """trip_id and prediction for every batch row, using only saved state."""
    return score_keeping_rows(model, batch, keep=[TRIP_KEY])


# ---- model comparison on a history prepared with its own state ------------------------


def assembled_history(
    history: DataFrame, include_end_time: bool = True, seed: int = SEED, preparation: PipelineModel | None = None
) -> DataFrame:
    """History prepared with state fitted on all its rows, assembled, with the split flag.

    ``preparation`` is that fitted state if it is already at hand (it is fitted otherwise).
    Rows with a null or NaN feature are skipped. Columns: trip_id, duration_sec,
    features, is_train.
    """
    prepared = (preparation or fit_preparation(history)).transform(history)
    features = model_features(prepared.schema, include_end_time)
    return assemble(prepared, features).withColumn("is_train", is_train(TRIP_KEY, seed))


def held_out_predictions(assembled: DataFrame, kind: str, seed: int = SEED) -> DataFrame:
    """Fits ``kind`` on training rows; returns held-out trip_id, duration_sec, prediction."""
    model = fit_regressor(kind, assembled.where("is_train"), seed)
    test = assembled.where(~F.col("is_train"))
    return model.transform(test).select(TRIP_KEY, LABEL, PREDICTION)


def held_out_details(assembled: DataFrame, kind: str = "gbt", seed: int = SEED) -> DataFrame:
    """Held-out trip_id, duration_sec, the model's features as an array, and prediction."""
    model = fit_regressor(kind, assembled.where("is_train"), seed)
    scored = model.transform(assembled.where(~F.col("is_train")))
    return scored.select(TRIP_KEY, LABEL, features_as_array().alias(FEATURES), PREDICTION)


def error_by_segment(assembled: DataFrame, segments: list[str], kind: str = "gbt", seed: int = SEED) -> DataFrame:
    """Held-out rows, mean duration, mean prediction and rmse per value of each segment column.

    ``assembled`` has trip_id, duration_sec, features and the segment columns, whose values come out as
    text. A row counts once for each column; sums are formed on each task, so no value is a hot key.
    """
    train = is_train(TRIP_KEY, seed)
    scored = fit_regressor(kind, assembled.where(train), seed).transform(assembled.where(~train))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in segments])
    return (
        scored.select(LABEL, PREDICTION, F.inline(values))
        .groupBy("column_name", "value")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(LABEL).alias("mean_duration"),
            F.avg(PREDICTION).alias("mean_prediction"),
            rmse_column(LABEL, PREDICTION).alias("rmse"),
        )
    )


def split_metrics(assembled: DataFrame, kind: str = "gbt", seed: int = SEED) -> DataFrame:
    """One row: n_train, n_test, and held-out rmse and r2, computed in one pass."""
    model = fit_regressor(kind, assembled.where("is_train"), seed)
    scored = model.transform(assembled)
    test = ~F.col("is_train")
    y = F.when(test, F.col(LABEL))
    p = F.when(test, F.col(PREDICTION))
    return scored.agg(
        F.count(F.when(F.col("is_train"), 1)).cast("bigint").alias("n_train"),
        F.count(F.when(test, 1)).cast("bigint").alias("n_test"),
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(F.pow(y - p, 2)), F.var_pop(y.cast("double")))).alias("r2"),
    )


def compare_regressors(assembled: DataFrame, kinds=("linear", "decision_tree", "random_forest", "gbt"), seed: int = SEED) -> DataFrame:
    """Held-out n_test, rmse and r2 of each model kind, all on one split.

    All kinds learn from one training table, and one pass over the held-out rows scores them.
    """
    with prepared_once(assembled) as rows:
        with training_table(rows.where("is_train")) as table:
            models = {kind: regressor(kind, seed).fit(table) for kind in kinds}
        scored = rows.where(~F.col("is_train"))
        for kind, model in models.items():
            scored = model.setPredictionCol(kind).transform(scored)
        errors = [F.struct(rmse_column(LABEL, kind).alias("rmse"), r2_column(LABEL, kind).alias("r2")).alias(kind) for kind in kinds]
        row = scored.agg(F.count(F.lit(1)).alias("n_test"), *errors).first()
    results = [(kind, row["n_test"], row[kind]["rmse"], row[kind]["r2"]) for kind in kinds]
    return assembled.sparkSession.createDataFrame(results, "model string, n_test bigint, rmse double, r2 double")


def preview_predictions(assembled: DataFrame, n: int = 5, kind: str = "gbt", seed: int = SEED) -> DataFrame:
    """The ``n`` held-out rows with the smallest trip_id, with prediction and features."""
    model = fit_regressor(kind, assembled.where("is_train"), seed)
    first = assembled.where(~F.col("is_train")).orderBy(TRIP_KEY).limit(n)
    return (
        model.transform(first)
        .select(TRIP_KEY, LABEL, PREDICTION, FEATURES)
        .orderBy(TRIP_KEY)
    )


def feature_importances(assembled: DataFrame, features: list[str], kind: str = "gbt", seed: int = SEED) -> DataFrame:
    """Each feature's share of the fitted tree model's total impurity reduction.

    The model is fitted on training rows only; importances sum to 1. ``rank`` is 1 for
    the most important feature, ties broken by feature order.
    """
    model = fit_regressor(kind, assembled.where("is_train"), seed)
    weights = model.featureImportances.toArray().tolist()
    order = sorted(range(len(features)), key=lambda i: (-weights[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(i, features[i], float(weights[i]), rank[i]) for i in range(len(features))]
    return assembled.sparkSession.createDataFrame(rows, "position int, column_name string, importance double, rank int")
