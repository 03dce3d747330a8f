"""Duration regressors on the prepared trip table.

All four learners are MLlib estimators with MLlib's default settings apart from 15
boosting rounds and a minimum leaf size, with explicit seeds so results repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.operators.projection import numeric_feature_columns
from velocast.plans.preparation import KEEP_FLAG, derive_keeping_rows, preparation_stages
from velocast.plans.stages import FittedPreparation, TripStage
from velocast.schema import END_TIME_FEATURES, LABEL, TRIP_KEY
from velocast.session import ensure_checkpoint_dir

FEATURES = "features"
PREDICTION = "prediction"
SEED = 42
#: Rows in a leaf of any tree, at least: a few multi-day trips would otherwise get leaves of their own,
#: which cost more on unseen trips than they explain.
MIN_LEAF_ROWS = 50
#: Partitions of the training frame: so many at least, and one more for each further ``PARTITION_ROWS``.
#: Tree learners sample split candidates per partition, so a number that only depends on the rows makes
#: a model the same on every machine.
TRAIN_PARTITIONS = 16
PARTITION_ROWS = 250_000
MODEL_KINDS = ("linear", "decision_tree", "random_forest", "gbt")


def model_features(prepared_schema: T.StructType, include_end_time: bool = True) -> list[str]:
    """The 23 numeric model features in schema order (17 without end-time features)."""
    cols = numeric_feature_columns(prepared_schema)
    if not include_end_time:
        cols = [c for c in cols if c not in END_TIME_FEATURES]
    return cols


def feature_assembler(features: Sequence[str], handle_invalid: str = "skip") -> VectorAssembler:
    """Packs features into one vector; by default rows with a null or NaN feature drop."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid=handle_invalid)


def assemble(prepared: DataFrame, features: Sequence[str], keep: Sequence[str] = ("trip_id", LABEL)) -> DataFrame:
    return feature_assembler(features).transform(prepared).select(*keep, FEATURES)


def features_as_array(col: str = FEATURES) -> Column:
    return vector_to_array(F.col(col), "float64")


def regressor(kind: str, seed: int = SEED, label: str = LABEL, max_depth: int = 5, min_leaf_rows: int = MIN_LEAF_ROWS):
    common = {"featuresCol": FEATURES, "labelCol": label, "predictionCol": PREDICTION}
    if kind == "linear":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, **common)
    if kind == "decision_tree":
        return DecisionTreeRegressor(
            maxDepth=max_depth, maxBins=32, impurity="variance", minInstancesPerNode=min_leaf_rows, seed=seed, **common
        )
    if kind == "random_forest":
        return RandomForestRegressor(
            numTrees=20,
            maxDepth=max_depth,
            maxBins=32,
            impurity="variance",
            featureSubsetStrategy="onethird",
            bootstrap=True,
            minInstancesPerNode=min_leaf_rows,
            seed=seed,
            **common,
        )
    if kind == "gbt":
        return GBTRegressor(
            maxIter=15,
            maxDepth=max_depth,
            stepSize=0.1,
            lossType="squared",
            maxBins=32,
            minInstancesPerNode=min_leaf_rows,
            seed=seed,
            **common,
        )
    raise ValueError(f"unknown model kind {kind!r}; expected one of {MODEL_KINDS}")


def model_settings(kind: str = "gbt") -> str:
    """A short key of everything but the data that a saved model depends on."""
    model = regressor(kind)
    settings = sorted(f"{p.name}={v}" for p, v in model.extractParamMap().items())
    return hashlib.sha1("\n".join([*settings, f"partitions={TRAIN_PARTITIONS},{PARTITION_ROWS}"]).encode()).hexdigest()[:12]


def training_frame(train: DataFrame, rows: int) -> DataFrame:
    """The narrow (features, label) frame in a layout that depends on the trips alone.

    Rows are dealt out by a hash of the trip key and sorted by it, whatever files, partitions or
    cores they come from. Only the narrow rows are shuffled, once, before the many passes over them.
    """
    return (
        train.select(TRIP_KEY, FEATURES, LABEL)
        .repartition(max(TRAIN_PARTITIONS, -(-rows // PARTITION_ROWS)), TRIP_KEY)
        .sortWithinPartitions(TRIP_KEY, LABEL)
        .select(FEATURES, LABEL)
    )


@contextmanager
def on_disk(table: DataFrame) -> Iterator[DataFrame]:
    """``table``, kept on disk while it is in use."""
    table.persist(StorageLevel.DISK_ONLY)
    try:
        yield table
    finally:
        table.unpersist()


def prepared_once(trips: DataFrame) -> AbstractContextManager[DataFrame]:
    """``trips``, dealt out by trip key and kept on disk, so that several steps can read them.

    They would otherwise be prepared for each step, or be kept in parts as large as those of the files.
    """
    return on_disk(trips.repartition(TRIP_KEY))


def training_table(train: DataFrame) -> AbstractContextManager[DataFrame]:
    """The training frame of an assembled (features, label) frame, kept for as many fits as needed.

    Learners read it a few times (split sampling, binning) and then work on a copy of their own, which
    they keep in memory. So it is kept on disk, and memory is left to them. Boosting checkpoints its growing
    lineage to the session's reliable checkpoint folder every 10 rounds, so a lost executor costs at most
    those rounds.
    """
    ensure_checkpoint_dir(train.sparkSession)
    return on_disk(training_frame(train, train.count()))


def fit_regressor(kind: str, train: DataFrame, seed: int = SEED, **settings):
    """Fits on an assembled (features, label) frame; ``settings`` are those of :func:`regressor`."""
    with prepared_once(train.select(TRIP_KEY, FEATURES, LABEL)) as rows, training_table(rows) as table:
        return regressor(kind, seed, **settings).fit(table)


def score_keeping_rows(
    model: PipelineModel, df: DataFrame, prediction_col: str = PREDICTION, keep: Sequence[str] | None = None
) -> DataFrame:
    """Scores every row of ``df`` with a fitted preparation + assembler + regressor.

    Rows keep the ``keep`` columns (default: all) unchanged. ``prediction`` is null
    exactly for rows the preparation would remove or whose features are null or NaN. No
    join and no shuffle: filters become a mask, so each prediction stays on its own row.
    The label, if present, is hidden from every stage and only passed through. Columns
    neither kept nor needed by the model are pruned from the scan.
    """
    raw_cols = list(keep) if keep is not None else df.columns
    work = df.select(F.struct(*[F.col(c) for c in raw_cols]).alias("__raw"), *[c for c in df.columns if c != LABEL])
    work = derive_keeping_rows(preparation_stages(model), work)
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    features = assembler.getInputCols()
    valid = F.col(KEEP_FLAG)
    for c in features:
        dtype = work.schema[c].dataType
        ok = F.col(c).isNotNull()
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(F.col(c))
        valid = valid & ok
    work = work.withColumn(KEEP_FLAG, valid)
    work = assembler.copy({assembler.handleInvalid: "keep"}).transform(work)
    for stage in model.stages:
        if not isinstance(stage, (TripStage, FittedPreparation, VectorAssembler)):
            work = stage.transform(work)
    pred = F.when(F.col(KEEP_FLAG), F.col(PREDICTION)).cast("double").alias(prediction_col)
    return work.select("__raw.*", pred)
