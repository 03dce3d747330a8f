"""The trip preparation pipeline: cleaning and feature derivation with fitted state.

Step order matters, because each fitted step sees the rows left by the steps before it:

1. date parts, then day-part flags, of start and end time;
2. null birth years take the mean over *all* rows reaching this step (truncated to int);
3. age and age bands;
4. rows with a null gender drop;
5. the gender dictionary is fitted on the remaining rows (before the age filter);
6. geodesic station distance;
7. rows aged 110 or more drop;
8. the user-type dictionary is fitted on what is left; null or unknown labels drop.

``preparation_pipeline().fit(df)`` learns the mean and both dictionaries from ``df`` and
returns a ``PipelineModel`` that can be saved, reloaded and applied to other tables
without refitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.plans.stages import (
    DateParts,
    FittedPreparation,
    DayPartFlags,
    LabelIndexer,
    LabelIndexerModel,
    MeanImputer,
    MeanImputerModel,
    RiderAgeBands,
    RowFilter,
    StationDistance,
    TripStage,
)
from velocast.schema import BIRTH_YEAR, GENDER, LABEL, START_TIME, USER_TYPE

KEEP_FLAG = "__kept"
MAX_AGE = 110
DISTANCE = "station_distance"


def preparation_pipeline(day_in_week: str = "day_of_month") -> Pipeline:
    return Pipeline(
        stages=[
            DateParts(dayInWeek=day_in_week),
            DayPartFlags(),
            MeanImputer(inputCol=BIRTH_YEAR),
            RiderAgeBands(),
            RowFilter(condition=f"{GENDER} IS NOT NULL"),
            LabelIndexer(inputCol=GENDER, outputCol=f"{GENDER}_number"),
            StationDistance(),
            RowFilter(condition=f"age < {MAX_AGE}"),
            LabelIndexer(inputCol=USER_TYPE, outputCol=f"{USER_TYPE}_number"),
        ]
    )


def preparation_counts(df: DataFrame, *by: Column | str) -> DataFrame:
    """Rows by everything that the preparation learns from: labels, birth year and start year.

    Counts can be added up: those of single months (``by``) give the state of any run of months without
    reading a trip again.
    """
    start_year = F.year(START_TIME).alias("start_year")
    return df.groupBy(*by, GENDER, USER_TYPE, BIRTH_YEAR, start_year).agg(F.count(F.lit(1)).alias("n"))


def fit_from_counts(counts: DataFrame) -> PipelineModel:
    """The preparation fitted on the rows that ``counts`` stands for.

    The mean birth year comes from all rows, the gender dictionary from those with a gender, and that
    of user types from those whose age, by the imputed year, is also below the limit.
    """
    known = F.when(F.col(BIRTH_YEAR).isNotNull(), F.col("n"))
    by_gender = (
        counts.groupBy(F.col(GENDER).alias("label"))
        .agg(F.sum("n").alias("n"), F.sum(F.col(BIRTH_YEAR) * known).alias("year_sum"), F.sum(known).alias("year_count"))
        .collect()
    )
    year_count = sum(r["year_count"] or 0 for r in by_gender)
    if year_count == 0:
        raise ValueError(f"cannot impute {BIRTH_YEAR!r}: every value is null, so there is no mean")
    mean = sum(r["year_sum"] or 0 for r in by_gender) / year_count
    birth_year = F.coalesce(F.col(BIRTH_YEAR), F.lit(float(mean)).cast(counts.schema[BIRTH_YEAR].dataType))
    by_user = (
        counts.where(F.col(GENDER).isNotNull() & F.col(USER_TYPE).isNotNull() & (F.col("start_year") - birth_year < MAX_AGE))
        .groupBy(F.col(USER_TYPE).alias("label"))
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    labels = {name: [r["label"] for r in sorted(rows, key=lambda r: (-r["n"], r["label"])) if r["label"] is not None] for name, rows in ((GENDER, by_gender), (USER_TYPE, by_user))}
    fitted = []
    for stage in preparation_pipeline().getStages():
        if isinstance(stage, MeanImputer):
            fitted.append(MeanImputerModel(inputCol=BIRTH_YEAR, mean=float(mean)))
        elif isinstance(stage, LabelIndexer):
            name = stage.getOrDefault(stage.inputCol)
            fitted.append(LabelIndexerModel(inputCol=name, outputCol=stage.getOrDefault(stage.outputCol), labels=labels[name]))
        else:
            fitted.append(stage)
    return PipelineModel(stages=[FittedPreparation.of(fitted)])


def fit_preparation(df: DataFrame) -> PipelineModel:
    """Fits the birth-year mean and both label dictionaries on ``df`` in one pass.

    Gives the same model as ``preparation_pipeline().fit(df)``, which needs three.
    """
    counts = preparation_counts(df).persist()
    try:
        return fit_from_counts(counts)
    finally:
        counts.unpersist()


def prepare_features(df: DataFrame) -> DataFrame:
    """Prepares a table with state fitted on the table itself."""
    return fit_preparation(df).transform(df)


def prepare_with_state(model: PipelineModel, df: DataFrame, drop_label: bool = True) -> DataFrame:
    """Prepares ``df`` with already fitted state; the label is dropped first by default."""
    if drop_label:
        df = df.drop(LABEL)
    return model.transform(df)


def preparation_stages(model: PipelineModel) -> list[TripStage]:
    """The individual preparation steps of a fitted pipeline, in order."""
    out = []
    for s in model.stages:
        if isinstance(s, FittedPreparation):
            out.extend(s.steps())
        elif isinstance(s, TripStage):
            out.append(s)
    return out


def derive_keeping_rows(stages, df: DataFrame, keep_flag: str = KEEP_FLAG) -> DataFrame:
    """Applies the stages' column derivations to every row, without filtering.

    ``keep_flag`` is true exactly for rows every filter would keep (a null condition
    counts as false). Each condition is captured when its stage runs, so later stages
    cannot change its meaning.
    """
    out = df.withColumn(keep_flag, F.lit(True))
    for stage in stages:
        out = stage.derive(out)
        cond = stage.keep_condition()
        if cond is not None:
            out = out.withColumn(keep_flag, F.col(keep_flag) & F.coalesce(cond, F.lit(False)))
    return out


def with_distance(trips: DataFrame) -> DataFrame:
    """What models need of ``trips``, and the station distance, the one costly feature.

    It depends on no fitted state, so several preparations of one table can share it.
    """
    needed = [f.name for f in trips.schema if not isinstance(f.dataType, T.StringType) or f.name in (GENDER, USER_TYPE)]
    return StationDistance().derive(trips.select(*needed))


def schema_only_preparation() -> PipelineModel:
    """The preparation with placeholder state, for deriving the prepared schema.

    Transforming with it only builds a plan; nothing is fitted and no job runs.
    """
    stages = []
    for s in preparation_pipeline().getStages():
        if isinstance(s, MeanImputer):
            stages.append(MeanImputerModel(inputCol=s.getOrDefault(s.inputCol), mean=0.0))
        elif isinstance(s, LabelIndexer):
            stages.append(
                LabelIndexerModel(inputCol=s.getOrDefault(s.inputCol), outputCol=s.getOrDefault(s.outputCol), labels=[])
            )
        else:
            stages.append(s)
    return PipelineModel(stages=stages)
