"""A manifest of hash trees that shows for each row whether it is still what it was.

Rows are leaves, one tree per group (such as a language), and the groups' tops form one more tree.
Each level is a table of positions. Windows with fixed offsets back and ahead give every node its
siblings, and the first child of each run of eight hashes the parent, so a level costs one shuffle of
digests, and all levels above the leaves together an eighth of it. Trees are cut into chunks of
positions, so that a group with most of the rows is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.storage import materialize
from velocast.operators.alignment import with_dense_position

#: Children of a parent.
RUN = 8
#: Positions that one window holds; a power of ``RUN``, so that no run is cut.
CHUNK = RUN**4
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left: string, right: string>>"


@dataclass
class Manifest:
    """``leaves``: ``doc_id``, ``leaf`` and its siblings, by ``tree`` and ``pos``. ``runs``: for each
    run of leaves the siblings further up (``path``), the group's ``subroot`` and the ``root``."""

    leaves: DataFrame
    runs: DataFrame


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of all parts, one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself; null as ``-``."""

    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(field, columns))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds ``left`` and ``right``, the digests before and after each node within its run, joined."""
    chunk = Window.partitionBy("tree", F.floor(F.col("pos") / CHUNK)).orderBy("pos")
    slot = F.col("pos") % RUN
    length = F.least(F.lit(RUN), F.col("size") - F.col("pos") + slot)
    before = [F.when(slot >= k, F.lag("hash", k).over(chunk)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("hash", k).over(chunk)) for k in range(1, RUN)]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})


def _parents(level: DataFrame) -> DataFrame:
    """The next level, from the first child of each run; a tree's top is handed on as it is."""
    return level.where(F.col("pos") % RUN == 0).select(
        "tree",
        F.floor(F.col("pos") / RUN).alias("pos"),
        F.ceil(F.col("size") / RUN).alias("size"),
        F.when(F.col("size") > 1, digest("hash", "right")).otherwise(F.col("hash")).alias("hash"),
    )


def _climb(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """All levels from the leaves to the tops, for trees of up to ``largest`` leaves."""
    levels = [materialize(_with_siblings(leaves), "hash_leaves")]
    while largest > 1:
        levels.append(materialize(_with_siblings(_parents(levels[-1])), "hash_level"))
        largest = -(-largest // RUN)
    return levels


def _descend(level: DataFrame, above: DataFrame) -> DataFrame:
    """``level`` with the ``path`` of each node to the root; ``above`` has that of its parents."""
    parents = above.withColumnsRenamed({"tree": "_tree", "pos": "_pos", "path": "_path"})
    own = F.array(F.struct("left", "right")).cast(_PATH)
    joined = level.join(parents, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("pos") / RUN) == F.col("_pos")))
    path = F.when(F.col("size") > 1, F.concat(own, "_path")).otherwise(F.col("_path"))
    return joined.withColumn("path", path).drop("_tree", "_pos", "_path", "left", "right", "size")


def build_manifest(
    docs: DataFrame, columns: Sequence[str] = COLUMNS, group_col: str = "lang", id_col: str = "doc_id"
) -> Manifest:
    """Hash trees over the rows of ``docs``, one per value of ``group_col``, and one over those.

    Leaves ascend by id and groups by value, nulls first; every eight consecutive nodes become one
    until one is left. The tables are stored below ``spark.checkpoint.dir``.

    Null values, ids and groups are values of their own. Rows with the same id are ordered by their
    digest. Texts may be empty or very long. An empty table gives a manifest without rows. Columns
    that aren't in ``columns`` have no influence.
    """
    rows = docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("doc_id"), leaf_digest(columns).alias("hash"))
    placed = with_dense_position(rows, [F.col("group").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "hash"], "at")
    groups = placed.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = materialize(with_dense_position(groups, ["first"], "tree"), "hash_trees")
    # A row finds its tree by group and stretch of positions, so that no group is a single key.
    stretch = lambda at: F.floor(at / CHUNK)
    reach = F.sequence(stretch(F.col("first")), stretch(F.col("first") + F.col("size") - 1))
    spread = trees.select(F.col("group").alias("_group"), "first", "size", "tree", F.explode(reach).alias("_stretch"))
    found = placed.join(spread, placed["group"].eqNullSafe(F.col("_group")) & (stretch(F.col("at")) == F.col("_stretch")))
    leaves = found.select("tree", (F.col("at") - F.col("first")).alias("pos"), "size", "hash", "doc_id")

    total = trees.agg(F.max("size").alias("largest"), F.count(F.lit(1)).alias("trees")).first()
    levels = _climb(leaves, total["largest"] or 0)
    tops = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(total["trees"]).alias("size"), "hash")
    crown = _climb(tops, total["trees"])
    above = crown[-1].select("tree", "pos", F.array().cast(_PATH).alias("path"), F.col("hash").alias("root"))
    for level in reversed(crown):
        above = _descend(level, above).select("tree", "pos", "path", "root", F.col("hash").alias("subroot"))
        above = above if level is crown[0] else above.drop("subroot")
    above = above.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", "root", "subroot")
    for level in reversed(levels[1:]):
        above = _descend(level, above).drop("hash")
    return Manifest(levels[0].withColumnRenamed("hash", "leaf"), materialize(above, "hash_runs"))


def proof_digest(path: str = "path") -> Column:
    """Digest of all siblings on the way to the root, level by level, left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def folded_root(leaf: Column, path: str = "path") -> Column:
    """The root that a leaf with the siblings of ``path`` leads to."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def verify(docs: DataFrame, manifest: Manifest, columns: Sequence[str] = COLUMNS, id_col: str = "doc_id") -> DataFrame:
    """Checks every row of ``docs`` against the manifest, each on its own.

    Returns ``doc_id``; ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` as the manifest has them;
    ``folded_root``, computed from the row as it is now; and ``verified``, whether that is the root.

    Of entries with one id, a row is held against the one that equals it, else against the
    one with the least digest. A row whose id isn't in the manifest has nulls and isn't verified.
    """
    now = docs.select(F.col(id_col).alias("doc_id"), leaf_digest(columns).alias("found"))
    place = F.struct("tree", "pos")
    same = manifest.leaves.groupBy(F.col("doc_id").alias("_id"), "leaf").agg(F.min(place).alias("same"))
    other = same.groupBy(F.col("_id").alias("_other")).agg(F.min_by("same", "leaf").alias("other"))
    now = now.join(same, now["doc_id"].eqNullSafe(F.col("_id")) & (F.col("found") == F.col("leaf")), "left")
    now = now.join(other, now["doc_id"].eqNullSafe(F.col("_other")), "left")
    at = F.coalesce("same", "other")
    now = now.select("doc_id", "found", at["tree"].alias("_tree"), at["pos"].alias("_pos"))
    entries = manifest.leaves.drop("doc_id").withColumnRenamed("leaf", "hash")
    entries = now.join(entries, (F.col("tree") == F.col("_tree")) & (F.col("pos") == F.col("_pos")), "left").drop("_tree", "_pos")
    known = _descend(entries.where("tree IS NOT NULL"), manifest.runs).select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", proof_digest().alias("proof_sha256"), folded_root(F.col("found")).alias("folded_root")
    )
    gone = [F.lit(None).cast("string").alias(c) for c in known.columns[1:]]
    missing = entries.where("tree IS NULL").select("doc_id", *gone)
    return known.union(missing).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
