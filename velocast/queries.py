"""Named queries over a folder of trip tables.

Each function takes a ``SparkSession`` and the folder holding ``trip_history``,
``trip_batch``, ``trip_feed`` and ``trip_export_lines`` (parquet), reads the whole tables
it needs with explicit schemas and returns a DataFrame. Queries that write (sinks, loads,
saved models, streams) use folders under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.calendar import date_part_columns, day_part_columns, weekday
from velocast.functions.geodesic import geodesic_distance_km
from velocast.functions.rider import age_band_columns, gender_code, rider_age, user_type_code
from velocast.operators import alignment, distances, distributions, overlaps, projection, split, stats
from velocast.plans import jobs, store
from velocast.plans.modeling import FEATURES, PREDICTION, assemble, features_as_array, model_features
from velocast.plans.preparation import (
    fit_preparation,
    prepare_features as prepare_with_own_state,
    prepare_with_state,
    schema_only_preparation,
)
from velocast.plans.stages import MeanImputer
from velocast.schema import BIRTH_YEAR, COORDINATES, GENDER, LABEL, TIME_COLUMNS, TRIP_COLUMNS, TRIP_KEY, TRIP_SCHEMA, USER_TYPE
from velocast.session import dataset_fingerprint, dataset_key, fresh_path, job_path
from velocast.sources import csv_lines, exports, merged
from velocast.sources.csv_files import read_trips_csv, write_trips_csv
from velocast.sources.tables import read_export_lines, read_feed, read_trips, table_path
from velocast.streaming import errors as error_stream


def _path(data_dir: str, name: str) -> str:
    return table_path(data_dir, name)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, _path(data_dir, "trip_history"))


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, _path(data_dir, "trip_batch"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_lines(spark, _path(data_dir, "trip_export_lines"))


# ---- projections and filters ---------------------------------------------------------


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id, start_time, user_type and duration_sec of every history row."""
    return projection.select_columns(_history(spark, data_dir), [TRIP_KEY, "start_time", USER_TYPE, LABEL])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new batch without its label, as it must look before scoring."""
    return projection.drop_columns(_batch(spark, data_dir), [LABEL])


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History trips with a recorded gender."""
    return projection.drop_null_rows(_history(spark, data_dir), [GENDER])


def filter_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id and age of history trips whose rider is younger than 110."""
    aged = _history(spark, data_dir).select(TRIP_KEY, rider_age().alias("age"))
    return projection.filter_max_age(aged)


def select_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature columns, read off the prepared history's schema (no job runs)."""
    schema = schema_only_preparation().transform(_history(spark, data_dir)).schema
    return spark.createDataFrame(list(enumerate(model_features(schema))), "position int, column_name string")


# ---- scalar column functions ---------------------------------------------------------


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, year, month and day of month (the model's day-in-week) of start and end."""
    cols = {}
    for t in TIME_COLUMNS:
        cols.update(date_part_columns(t))
    return _history(spark, data_dir).select(TRIP_KEY, *[c.alias(n) for n, c in cols.items()])


def date_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """True weekday (Monday 0) of start and end times."""
    return _history(spark, data_dir).select(
        TRIP_KEY, *[weekday(t).alias(f"{t}_weekday") for t in TIME_COLUMNS]
    )


def day_part_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning, noon, evening and night flags of start and end times."""
    cols = {}
    for t in TIME_COLUMNS:
        cols.update(day_part_columns(t))
    return _history(spark, data_dir).select(TRIP_KEY, *[c.alias(n) for n, c in cols.items()])


def rider_age_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider age in the start year, without imputation."""
    return _history(spark, data_dir).select(TRIP_KEY, rider_age().alias("age"))


def age_band_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and its child, young, middle and old flags, without imputation."""
    aged = _history(spark, data_dir).select(TRIP_KEY, rider_age().alias("age"))
    return aged.select(TRIP_KEY, "age", *[c.alias(n) for n, c in age_band_columns("age").items()])


def gender_code_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender as a fixed integer code (Male 0, Female 1, Other 2, else 3)."""
    return _history(spark, data_dir).select(TRIP_KEY, gender_code().alias(GENDER))


def user_type_code_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """User type as a fixed integer code (Customer 1, Subscriber 0, else null)."""
    return _history(spark, data_dir).select(TRIP_KEY, user_type_code().alias(USER_TYPE))


def station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geodesic km between each trip's start and end coordinates, as float."""
    km = geodesic_distance_km(*COORDINATES).cast("float")
    return _history(spark, data_dir).select(TRIP_KEY, km.alias("station_distance"))


def station_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and geodesic km per distinct pair of start and end coordinates."""
    return distances.station_pair_distances(_history(spark, data_dir))


# ---- statistics and fitted state ------------------------------------------------------


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null birth years of the history."""
    return stats.column_mean(_history(spark, data_dir), BIRTH_YEAR)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth years with nulls filled by the mean, truncated to the integer type."""
    history = _history(spark, data_dir).select(TRIP_KEY, BIRTH_YEAR)
    return MeanImputer(inputCol=BIRTH_YEAR).fit(history).transform(history)


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and user-type dictionaries: label, count and rank by falling frequency."""
    table = stats.frequency_table(_history(spark, data_dir), [GENDER, USER_TYPE])
    return table.select("column_name", "label", "frequency", "index")


def describe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric and string column of the raw history."""
    return stats.describe_profile(_history(spark, data_dir))


def profile_prepared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric and string column of the prepared history."""
    return stats.describe_profile(_prepared_history(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each model feature with duration on the prepared history."""
    prepared = _prepared_history(spark, data_dir)
    return stats.target_correlation(prepared, model_features(prepared.schema), LABEL)


# ---- preparation -----------------------------------------------------------------------


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history cleaned and with its 24 derived columns, state fitted on itself."""
    return _prepared_history(spark, data_dir)


def _prepared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history prepared with its own fitted state (fitted once per version of its files)."""
    return history_preparation(spark, data_dir).transform(_history(spark, data_dir))


def history_preparation(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Preparation state fitted on the whole history, saved once per version of its files."""
    history_path = _path(data_dir, "trip_history")
    base = job_path(spark, "models", "preparation", dataset_fingerprint(spark, history_path))
    model = store.load_latest(spark, base)
    if model is None:
        model = store.load_version(store.save_version(spark, fit_preparation(_history(spark, data_dir)), base))
    return model


def prepare_scoring_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new batch prepared with the history's mean and dictionaries, label dropped."""
    return prepare_with_state(history_preparation(spark, data_dir), _batch(spark, data_dir))


def prepare_batch_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new batch prepared with state refitted on the batch itself, label dropped."""
    return prepare_with_own_state(projection.drop_columns(_batch(spark, data_dir), [LABEL]))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 features of each prepared history trip as an array, next to the label."""
    prepared = _prepared_history(spark, data_dir)
    packed = assemble(prepared, model_features(prepared.schema))
    return packed.select(TRIP_KEY, features_as_array().alias(FEATURES), LABEL)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's side of the repeatable 70/30 hash split."""
    return _history(spark, data_dir).select(TRIP_KEY, split.is_train().alias("is_train"))


# ---- models ----------------------------------------------------------------------------


def _assembled(spark: SparkSession, data_dir: str, include_end_time: bool = True) -> DataFrame:
    state = history_preparation(spark, data_dir)
    return jobs.assembled_history(_history(spark, data_dir), include_end_time, preparation=state)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a least-squares linear model."""
    return jobs.held_out_predictions(_assembled(spark, data_dir), "linear")


def decision_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a depth-5 regression tree."""
    return jobs.held_out_predictions(_assembled(spark, data_dir), "decision_tree")


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a 20-tree random forest."""
    return jobs.held_out_predictions(_assembled(spark, data_dir), "random_forest")


def gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the 15-round gradient-boosted trees."""
    return jobs.held_out_predictions(_assembled(spark, data_dir), "gbt")


def train_evaluate_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes and held-out RMSE and R2 of the boosted model."""
    return jobs.split_metrics(_assembled(spark, data_dir), "gbt")


def gbt_without_end_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_evaluate_gbt, without the end-time features that leak the label."""
    return jobs.split_metrics(_assembled(spark, data_dir, include_end_time=False), "gbt")


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE and R2 of all four models on one split."""
    return jobs.compare_regressors(_assembled(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the 23 features contributes to the boosted duration model."""
    history = _history(spark, data_dir)
    features = model_features(schema_only_preparation().transform(history).schema)
    return jobs.feature_importances(_assembled(spark, data_dir), features, "gbt")


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five held-out rows with the smallest trip_id: label, prediction and features."""
    preview = jobs.preview_predictions(_assembled(spark, data_dir))
    return preview.select(TRIP_KEY, LABEL, PREDICTION, features_as_array().alias(FEATURES))


# ---- the main job and scoring ------------------------------------------------------------


def run_duration_job(spark: SparkSession, data_dir: str) -> jobs.DurationJobResult:
    """Trains on the history, saves the model and writes the scored batch as CSV."""
    return jobs.predict_trip_durations_job(
        spark,
        _history(spark, data_dir),
        _batch(spark, data_dir),
        output_path=fresh_path(spark, "scored_batches"),
        model_base=jobs.duration_model_path(spark, _path(data_dir, "trip_history")),
    )


def predict_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch trip, unchanged, with the prediction of the model trained on history."""
    return run_duration_job(spark, data_dir).scored


def predict_from_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job from CSV to CSV: history from raw exports, batch from CSV files with a header.

    Export lines that can't be parsed are quarantined and train nothing.
    """
    lines = _path(data_dir, "trip_export_lines")
    base = job_path(spark, "csv_jobs", dataset_fingerprint(spark, lines))
    loaded = exports.load_trip_exports(_lines(spark, data_dir), f"{base}/history", f"{base}/quarantine")
    incoming = fresh_path(spark, "incoming_batches")
    write_trips_csv(_batch(spark, data_dir), incoming)
    job = jobs.predict_trip_durations_job(
        spark,
        exports.read_trip_table(spark, loaded.trips_path).select(*TRIP_COLUMNS),
        read_trips_csv(spark, incoming, TRIP_SCHEMA),
        output_path=fresh_path(spark, "scored_batches"),
        model_base=f"{base}/models",
    )
    return job.scored


def evaluate_batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the main job's predictions match the batch's recorded durations.

    The predictions are those of the newest saved model for this history (trained and
    saved first if there is none), scored on the batch exactly as the main job scores it;
    the recorded duration is only passed through, never an input.
    """
    model = jobs.load_or_train_duration_model(spark, _path(data_dir, "trip_history"))
    scored = jobs.score_keeping_rows(model, _batch(spark, data_dir), keep=[LABEL])
    has = F.col(PREDICTION).isNotNull()
    y = F.when(has, F.col(LABEL))
    p = F.when(has, F.col(PREDICTION))
    return scored.agg(
        F.count(F.when(has, 1)).cast("bigint").alias("n_scored"),
        F.count(F.when(~has, 1)).cast("bigint").alias("n_unscored"),
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(F.pow(y - p, 2)), F.var_pop(y.cast("double")))).alias("r2"),
    )


def score_batch_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id and prediction for every batch row from the saved model, never refitted."""
    model = jobs.load_or_train_duration_model(spark, _path(data_dir, "trip_history"))
    return jobs.score_with_saved_model(model, _batch(spark, data_dir))


# ---- CSV sources and sinks ---------------------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good export lines as typed trips, with their file and line number."""
    return csv_lines.scan_export_lines(_lines(spark, data_dir))


def csv_scan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot be parsed as trips, with the reason."""
    return csv_lines.rejected_export_lines(_lines(spark, data_dir))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file's column types, inferred from its values."""
    return csv_lines.infer_export_schema(_lines(spark, data_dir))


def load_trip_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the exports into a month-partitioned trip table (reruns replace) and reads it."""
    lines_path = _path(data_dir, "trip_export_lines")
    base = job_path(spark, "trip_exports", dataset_fingerprint(spark, lines_path))
    loaded = exports.load_trip_exports(read_export_lines(spark, lines_path), f"{base}/trips", f"{base}/quarantine")
    return exports.read_trip_table(spark, loaded.trips_path)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch written as header CSV to a fresh folder and read back."""
    out = fresh_path(spark, "csv_sink")
    write_trips_csv(_batch(spark, data_dir), out, mode="errorifexists")
    return read_trips_csv(spark, out, TRIP_SCHEMA)


# ---- streaming ---------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    key = dataset_key(_path(data_dir, "trip_feed"), _path(data_dir, "trip_history"))
    base = job_path(spark, "streams", name, key)
    return f"{base}/output", f"{base}/checkpoint"


# ---- combined tables and distributions ----------------------------------------------------


def station_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, share of all trips and duration percentiles per start station, null for dockless starts."""
    found = distributions.group_percentiles(_history(spark, data_dir), "start_station_id", LABEL, [10, 50, 90, 99])
    points = [F.col(f"p{p}").alias(f"p{p}_sec") for p in (10, 50, 90, 99)]
    return found.select("start_station_id", F.col("rows").alias("trips"), F.col("share").alias("trip_share"), *points)


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature's distribution in the new batch is from the history's."""
    state = history_preparation(spark, data_dir)
    history = state.transform(_history(spark, data_dir))
    batch = prepare_with_state(state, _batch(spark, data_dir))
    names = {"left_count": "history_count", "right_count": "batch_count", "left_mean": "history_mean", "right_mean": "batch_mean", "gap": "drift"}
    return distributions.distribution_gaps(history, batch, model_features(history.schema)).withColumnsRenamed(names)


def find_impossible_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """History trips that end after their bike had set off again, with the trip that followed."""
    return overlaps.overlapping_trips(_history(spark, data_dir))


def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted model's held-out error by station, hour, month, gender and user type."""
    segments = ["start_station_id", "start_time_hour", "start_time_month", GENDER, USER_TYPE]
    prepared = history_preparation(spark, data_dir).transform(_history(spark, data_dir))
    return jobs.error_by_segment(assemble(prepared, model_features(prepared.schema), keep=(TRIP_KEY, LABEL, *segments)), segments)


# ---- row identity ------------------------------------------------------------------------


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique 64-bit id for every history row, fixed once assigned."""
    return alignment.with_row_id(_history(spark, data_dir).select(TRIP_KEY), "id")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and batch trip ids paired by position in trip_id order."""
    left = _history(spark, data_dir).select(F.col(TRIP_KEY).alias("history_trip_id"))
    right = _batch(spark, data_dir).select(F.col(TRIP_KEY).alias("batch_trip_id"))
    return alignment.zip_by_position(left, right, ["history_trip_id"], ["batch_trip_id"], "id")
