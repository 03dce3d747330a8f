"""Distances computed once per distinct coordinate pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.geodesic import geodesic_distance_km
from velocast.schema import COORDINATES


def station_pair_distances(df: DataFrame, coordinates=COORDINATES) -> DataFrame:
    """One row per distinct (start lat, start lon, end lat, end lon) with all four set.

    ``trips`` counts the rows of each pair and ``distance_km`` is the WGS-84 geodesic
    distance (double). Pairs are counted with map-side partial aggregation, so a hot
    station pair costs one row per task before the shuffle; the distance kernel then runs
    once per pair rather than once per trip.
    """
    cols = list(coordinates)
    pairs = (
        df.where(F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull() & F.col(cols[2]).isNotNull() & F.col(cols[3]).isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return pairs.withColumn("distance_km", geodesic_distance_km(*cols))
