"""``pyspark.ml`` stages of the trip preparation.

Every stage is a plain column transformation or a row filter; fitted state (the birth-year
mean and the label dictionaries) is learned once, kept in a model's params and saved with
the pipeline. Transforms are native Spark expressions apart from the distance, which is an
Arrow-batched pandas UDF.

Each stage separates what it *adds* (``derive``) from which rows it *keeps*
(``keep_condition``). ``transform`` does both; scoring can instead keep every row and
mask the prediction of rows a filter would have removed, which needs no join.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.calendar import date_part_columns, day_part_columns
from velocast.functions.geodesic import geodesic_distance_km
from velocast.functions.rider import age_band_columns, rider_age


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class TripStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A preparation step: adds columns, then optionally keeps only some rows."""

    def derive(self, df: DataFrame) -> DataFrame:
        return df

    def keep_condition(self) -> Column | None:
        return None

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.derive(df)
        cond = self.keep_condition()
        return out if cond is None else out.where(cond)

    def _set_kwargs(self, kwargs: dict) -> None:
        self._set(**{k: v for k, v in kwargs.items() if v is not None})


class DateParts(TripStage):
    """Hour, year, month and day-in-week columns for each time column."""

    timeCols = _param("timeCols", "time columns to split", TypeConverters.toListString)
    dayInWeek = _param(
        "dayInWeek", "'day_of_month' (as the model was built) or 'weekday'", TypeConverters.toString
    )

    @keyword_only
    def __init__(self, timeCols=None, dayInWeek=None):
        super().__init__()
        self._setDefault(timeCols=["start_time", "end_time"], dayInWeek="day_of_month")
        self._set_kwargs(self._input_kwargs)

    def derive(self, df):
        cols = {}
        for t in self.getOrDefault(self.timeCols):
            cols.update(date_part_columns(t, self.getOrDefault(self.dayInWeek)))
        return df.withColumns(cols)


class DayPartFlags(TripStage):
    """0/1 morning, noon, evening and night flags for each time column."""

    timeCols = _param("timeCols", "time columns to flag", TypeConverters.toListString)

    @keyword_only
    def __init__(self, timeCols=None):
        super().__init__()
        self._setDefault(timeCols=["start_time", "end_time"])
        self._set_kwargs(self._input_kwargs)

    def derive(self, df):
        cols = {}
        for t in self.getOrDefault(self.timeCols):
            cols.update(day_part_columns(t))
        return df.withColumns(cols)


class MeanImputerModel(TripStage):
    """Replaces nulls with a fitted mean, cast to the column's own type.

    For an integer column the cast truncates toward zero (1980.67 fills as 1980).
    """

    inputCol = _param("inputCol", "column to fill", TypeConverters.toString)
    mean = _param("mean", "fitted mean of the non-null values", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol=None, mean=None):
        super().__init__()
        self._set_kwargs(self._input_kwargs)

    def getMean(self) -> float:
        return self.getOrDefault(self.mean)

    def derive(self, df):
        name = self.getOrDefault(self.inputCol)
        dtype = df.schema[name].dataType
        fill = F.lit(self.getMean()).cast(dtype)
        return df.withColumn(name, F.coalesce(F.col(name), fill))


class MeanImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the mean of a column's non-null values over every input row."""

    inputCol = _param("inputCol", "column to fill", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None):
        super().__init__()
        self._setDefault(inputCol="member_birth_year")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df):
        name = self.getOrDefault(self.inputCol)
        mean = df.agg(F.avg(F.col(name)).alias("m")).first()["m"]
        if mean is None:
            raise ValueError(f"cannot impute {name!r}: every value is null, so there is no mean")
        return MeanImputerModel(inputCol=name, mean=float(mean))


class RiderAgeBands(TripStage):
    """``age`` from start year and birth year, then the four 0/1 age bands."""

    startCol = _param("startCol", "trip start time", TypeConverters.toString)
    birthYearCol = _param("birthYearCol", "birth year", TypeConverters.toString)

    @keyword_only
    def __init__(self, startCol=None, birthYearCol=None):
        super().__init__()
        self._setDefault(startCol="start_time", birthYearCol="member_birth_year")
        self._set_kwargs(self._input_kwargs)

    def derive(self, df):
        age = rider_age(self.getOrDefault(self.startCol), self.getOrDefault(self.birthYearCol))
        return df.withColumn("age", age).withColumns(age_band_columns("age"))


class RowFilter(TripStage):
    """Keeps rows satisfying a SQL condition; a null condition drops the row."""

    condition = _param("condition", "SQL boolean expression", TypeConverters.toString)

    @keyword_only
    def __init__(self, condition=None):
        super().__init__()
        self._set_kwargs(self._input_kwargs)

    def keep_condition(self):
        return F.expr(self.getOrDefault(self.condition))


class StationDistance(TripStage):
    """Geodesic km between start and end coordinates, as float; null if invalid.

    A table that has the distance column already keeps it.
    """

    coordinateCols = _param(
        "coordinateCols", "start lat, start lon, end lat, end lon", TypeConverters.toListString
    )
    outputCol = _param("outputCol", "distance column", TypeConverters.toString)

    @keyword_only
    def __init__(self, coordinateCols=None, outputCol=None):
        super().__init__()
        self._setDefault(
            coordinateCols=[
                "start_station_latitude",
                "start_station_longitude",
                "end_station_latitude",
                "end_station_longitude",
            ],
            outputCol="station_distance",
        )
        self._set_kwargs(self._input_kwargs)

    def derive(self, df):
        if self.getOrDefault(self.outputCol) in df.columns:
            return df
        km = geodesic_distance_km(*self.getOrDefault(self.coordinateCols))
        return df.withColumn(self.getOrDefault(self.outputCol), km.cast("float"))


class LabelIndexerModel(TripStage):
    """Maps each known label to its rank (0.0 = most frequent); unknown and null drop.

    The rank is the label's position in a constant array, whatever its length, so a lookup stays in
    generated code and needs no join. Learners see a number in which rarer labels are higher.
    """

    inputCol = _param("inputCol", "label column", TypeConverters.toString)
    outputCol = _param("outputCol", "index column", TypeConverters.toString)
    labels = _param("labels", "labels by falling frequency", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, labels=None):
        super().__init__()
        self._set_kwargs(self._input_kwargs)

    def getLabels(self) -> list[str]:
        return list(self.getOrDefault(self.labels))

    def index_column(self) -> Column:
        labels = F.array(*map(F.lit, self.getLabels())).cast("array<string>")
        found = F.array_position(labels, F.col(self.getOrDefault(self.inputCol)))
        return F.nullif(found, F.lit(0).cast("long")).cast("double") - 1.0

    def derive(self, df):
        return df.withColumn(self.getOrDefault(self.outputCol), self.index_column())

    def keep_condition(self):
        return F.col(self.getOrDefault(self.outputCol)).isNotNull()


class LabelIndexer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a label dictionary by falling frequency, ties by code-point order.

    Counting is one partial-then-final aggregation per distinct label; only the dictionary
    (one entry per distinct label) reaches the driver.
    """

    inputCol = _param("inputCol", "label column", TypeConverters.toString)
    outputCol = _param("outputCol", "index column", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df):
        name = self.getOrDefault(self.inputCol)
        rows = (
            df.where(F.col(name).isNotNull())
            .groupBy(F.col(name).alias("label"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("label").asc())
            .collect()
        )
        return LabelIndexerModel(
            inputCol=name, outputCol=self.getOrDefault(self.outputCol), labels=[r["label"] for r in rows]
        )


class FittedPreparation(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """All fitted preparation steps as one saveable stage.

    The steps and their state are kept as one JSON param, so saving or loading the
    preparation is a single small write or read instead of one per step. ``steps()``
    rebuilds the individual stages, which transforms and masked scoring use.
    """

    stepSpecs = _param("stepSpecs", "JSON list of [step class, params]", TypeConverters.toString)

    @keyword_only
    def __init__(self, stepSpecs=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @classmethod
    def of(cls, steps) -> "FittedPreparation":
        specs = [[type(s).__name__, {p.name: s.getOrDefault(p) for p in s.params if s.isDefined(p)}] for s in steps]
        return cls(stepSpecs=json.dumps(specs))

    def steps(self) -> list[TripStage]:
        return [_STEP_CLASSES[name](**params) for name, params in json.loads(self.getOrDefault(self.stepSpecs))]

    def _transform(self, df):
        for step in self.steps():
            df = step.transform(df)
        return df


_STEP_CLASSES = {
    c.__name__: c
    for c in (DateParts, DayPartFlags, MeanImputerModel, RiderAgeBands, RowFilter, StationDistance, LabelIndexerModel)
}
