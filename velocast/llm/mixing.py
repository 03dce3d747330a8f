"""Mixing sources to target weights by pivotal dependent rounding.

A source that should appear 1.3 times gives each of its documents a copy probability of 0.3
on top of one whole copy. Independent draws would miss the target by chance; here documents duel
instead, and one moves its probability to the other side until one side is settled at no copy or
one copy. The sum of expected words stays what it was in every duel, so the words that a
source ends up with differ from its target by half its last undecided document at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.storage import materialize
from velocast.operators.alignment import with_dense_position

#: Documents that duel within one task at a time; each such bucket leaves one undecided document.
BUCKET = 256


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_copies: int) -> DataFrame:
    """Target words per source of ``sizes`` (``source``, ``size``).

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` times
    all words by them. No target exceeds ``max_copies`` times its source; what is left over goes
    to the other sources by weight. Only totals of the source table reach the driver.
    """
    totals = with_dense_position(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs")),
        [F.col("source").asc_nulls_last()],
        "place",
    )
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    weighed = totals.withColumn("weight", weight).withColumn("most", (max_copies * F.col("source_size")).cast("double"))
    # Words per unit of weight: it rises as full sources hand on their excess, until none is added.
    level = 0.0
    while True:
        full = F.col("weight") * level > F.col("most")
        row = weighed.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("full"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not row["words"] or not row["open"]:
            break
        raised = (share * row["words"] - row["full"]) / row["open"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighed.select(
        F.col("source").alias("target_source"),
        "source_size",
        "source_docs",
        F.least(F.col("most"), F.col("weight") * level).alias("target"),
    )


def _chance(*keys: Column) -> Column:
    """A number from 0 up to 1 that depends on ``keys`` alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def _duel(state: Column, unit: Column, level: int) -> Column:
    """One document against all that follow it in its bucket.

    The document takes words from the others or gives them its own, by chance, so far that it or
    all the others are settled. What the others win or lose they share in proportion: their mass
    is ``keep`` x mass + ``add`` x size from then on.
    """

    def weigh(own: Column) -> Column:
        rest_mass, rest_size = state["mass"] - own, state["size"] - unit["size"]
        return F.struct(
            own.alias("own"),
            F.greatest(rest_mass, F.lit(0.0)).alias("mass"),
            F.greatest(rest_size - rest_mass, F.lit(0.0)).alias("room"),
            rest_size.alias("size"),
        )

    def decide(duel: Column) -> Column:
        rise, fall = F.least(unit["size"] - duel["own"], duel["mass"]), F.least(duel["own"], duel["room"])
        won = _chance(unit["id"], F.lit(level)) * (rise + fall) < fall
        return F.struct(
            duel["mass"].alias("mass"),
            duel["size"].alias("size"),
            won.alias("won"),
            F.when(won, rise).otherwise(-fall).alias("move"),
            (duel["own"] + F.when(won, rise).otherwise(-fall)).alias("own"),
            F.coalesce(F.when(won, F.try_divide(rise, duel["mass"])).otherwise(F.try_divide(fall, duel["room"])), F.lit(0.0)).alias(
                "change"
            ),
        )

    def outcome(duel: Column) -> Column:
        open_ = F.least(duel["own"], unit["size"] - duel["own"]) > 1e-6
        left = F.struct(unit["size"].alias("size"), unit["id"].alias("id"), duel["own"].alias("mass"))
        copies = (duel["own"] > unit["size"] / 2).cast("int")
        settled = F.struct(unit["size"].alias("size"), unit["id"].alias("id"), copies.alias("copies"))
        return F.struct(
            (state["keep"] * (1 - duel["change"])).alias("keep"),
            (state["add"] * (1 - duel["change"]) + F.when(duel["won"], 0.0).otherwise(duel["change"])).alias("add"),
            (duel["mass"] - duel["move"]).alias("mass"),
            duel["size"].alias("size"),
            F.when(open_, left).otherwise(state["left"]).alias("left"),
            F.when(open_, state["settled"]).otherwise(F.concat(state["settled"], F.array(settled))).alias("settled"),
        )

    step = F.array(state["keep"] * unit["mass"] + state["add"] * unit["size"])
    for part in (weigh, decide, outcome):
        step = F.transform(step, part)
    return F.get(step, F.lit(0))


def _round_down_the_tree(units: DataFrame, most_buckets: int) -> DataFrame:
    """Settles ``units`` (``source``, ``bucket``, ``size``, ``id``, ``mass``), bucket by bucket.

    A bucket leaves one document undecided at most; these duel in the buckets of the next level,
    ``BUCKET`` of them at a time, until one bucket per source is left.
    """
    id_type = units.schema["id"].dataType.simpleString()
    parts, level = [], 0
    while True:
        # Long documents duel first, so that a short one is left.
        buckets = units.groupBy("source", "bucket").agg(
            F.sort_array(F.collect_list(F.struct("size", "id", "mass")), asc=False).alias("units"),
            F.sum("mass").alias("mass"),
            F.sum("size").alias("size"),
        )
        start = F.struct(
            F.lit(1.0).alias("keep"),
            F.lit(0.0).alias("add"),
            F.col("mass").alias("mass"),
            F.col("size").alias("size"),
            F.lit(None).cast(f"struct<size:double,id:{id_type},mass:double>").alias("left"),
            F.array().cast(f"array<struct<size:double,id:{id_type},copies:int>>").alias("settled"),
        )

        def duel(state: Column, unit: Column) -> Column:
            return _duel(state, unit, level)

        done = materialize(
            buckets.select("source", "bucket", F.aggregate("units", start, duel).alias("duel")).select(
                "source", "bucket", "duel.left", "duel.settled"
            ),
            "mixing_duels",
        )
        parts.append(done.select("source", F.explode("settled").alias("unit")).select("source", "unit.*"))
        units = done.where(F.col("left").isNotNull()).select("source", F.floor(F.col("bucket") / BUCKET).alias("bucket"), "left.*")
        level += 1
        if most_buckets <= 1:
            break
        most_buckets = math.ceil(most_buckets / BUCKET)
    rounded = units.select("source", "size", "id", (F.col("mass") > F.col("size") / 2).cast("int").alias("copies"))
    for part in parts:
        rounded = rounded.unionByName(part)
    return rounded


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many whole copies of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of the source),
    ``copies`` and ``taken`` (words, repeats counted). A document is taken 0 to ``max_copies``
    times. Rows with the same id, source and size count as one document: its words are their sum
    in the targets, and the row returned for it stands for each of them. A null source is a source
    of its own; null and empty texts have size 0 and follow their source's whole copies. An empty
    table gives no rows. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long").alias("size"),
        ),
        "mixing_sizes",
    )
    targets = materialize(source_targets(sizes, weights, share, max_copies), "mixing_targets")
    distinct = sizes.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        distinct.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("whole", F.floor(rate).cast("int"))
        .withColumn("part", rate - F.floor(rate))
    )
    undecided = (F.col("part") > 0) & (F.col("size") > 0)
    buckets = F.ceil(F.col("source_docs") / BUCKET)
    words = (F.col("size") * F.col("rows")).cast("double")
    rounded = _round_down_the_tree(
        planned.where(undecided).select(
            "source",
            F.pmod(F.xxhash64("id", "size"), buckets).alias("bucket"),
            words.alias("size"),
            F.struct("id", "rows").alias("id"),
            (words * F.col("part")).alias("mass"),
        ),
        math.ceil((targets.agg(F.max("source_docs")).first()[0] or 0) / BUCKET),
    )
    settled = planned.where(~undecided).select("id", "source", "size", F.lit(0).alias("copies"))
    chosen = settled.unionByName(
        rounded.select("id.id", "source", (F.col("size") / F.col("id.rows")).cast("long").alias("size"), "copies")
    )
    copies = F.col("copies") + F.floor(rate).cast("int")
    return chosen.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        F.col("id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"),
    )
