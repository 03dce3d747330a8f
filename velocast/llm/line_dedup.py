"""Removing lines that appeared before, alone or in runs, found by winnowing.

Every line has a hash; the lesser one of every two lines in a row becomes a fingerprint, and so does every
line of ``LONG`` characters or more. A repeated run of two lines, or a repeated long line between new
neighbours, thus has a fingerprint in common with its first appearance. To extend matches line by line, each
fingerprint is looked up alone and together with the line on either side, each time at the first position of
just these lines in the corpus, whatever else surrounds other copies. What appeared before is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.storage import materialize

#: Lines of at least so many characters are always fingerprints: about a short sentence.
LONG = 40
_WORD = r"[^\x20\x09-\x0D]"


def _fingerprints(docs: DataFrame) -> DataFrame:
    """One row per fingerprint, and per fingerprint with a neighbour: document, first line, number of lines, hash."""
    worded = F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(_WORD)), lambda x: F.trim(x))
    least = lambda x, i: (x["hash"] <= F.get("lines", i - 1)["hash"]) | (x["hash"] <= F.get("lines", i + 1)["hash"])
    # The only line of a text has no neighbour to be compared with.
    chosen = lambda x, i: x["long"] | (F.size("lines") == 1) | least(x, i)
    place = lambda i, size, value: F.struct(i.alias("at"), F.lit(size).alias("size"), value.alias("hash"))
    alone = F.transform("lines", lambda x, i: F.when(chosen(x, i), place(i, 1, x["hash"])))
    # One of two lines in a row is always a fingerprint.
    paired = F.transform("lines", lambda x, i: F.when(i > 0, place(i - 1, 2, F.xxhash64(F.get("lines", i - 1)["hash"], x["hash"]))))
    return (
        docs.select("doc_id", F.transform(worded, lambda x: F.struct(F.xxhash64(x).alias("hash"), (F.length(x) >= LONG).alias("long"))).alias("lines"))
        .withColumn("prints", F.concat(alone, paired))
        # A plain explode would have Spark work out all of the above once more, to filter by its size.
        .select("doc_id", F.explode_outer("prints").alias("print"))
        .where(F.col("print").isNotNull())
        .select("doc_id", "print.*")
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deletes later copies of runs of lines; the first, by document id and position, stays.

    Returns ``doc_id``, ``text`` (what is left), ``n_lines`` and ``n_removed``. Lines
    are compared without spaces at their ends; blank lines are passed over and stay. Runs of two
    lines or more and single lines of ``LONG`` characters or more are always found, shorter single lines if they
    are fingerprints in both places. Null texts are empty. Rows that repeat an id lose the lines that any of them
    loses; null ids come first. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    prints = materialize(_fingerprints(texts), "line_fingerprints")
    first = (
        prints.groupBy("hash", "size")
        .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
        .select("hash", "size", "first")
    )
    gone = (
        prints.join(first, ["hash", "size"])
        .where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("at") == F.col("first.at"))))
        .select("doc_id", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("size") - 1)).alias("line"))
        .groupBy(F.col("doc_id").alias("gone_id"))
        .agg(F.collect_set("line").alias("gone"))
    )
    joined = texts.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")), "left")
    # Blank lines get no number; the others are numbered as in the fingerprints.
    return (
        joined.withColumn("all", F.split("text", "\n"))
        .withColumn("places", F.filter(F.transform("all", lambda x, i: F.when(x.rlike(_WORD), i)), lambda i: i.isNotNull()))
        .withColumn("out", F.transform(F.coalesce("gone", F.array().cast("array<int>")), lambda n: F.get("places", n)))
        .withColumn("left", F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "out"))
        .select(
            "doc_id",
            F.when(F.size("out") == 0, F.col("text")).otherwise(F.array_join(F.transform("left", lambda i: F.get("all", i)), "\n")).alias("text"),
            F.size("all").cast("long").alias("n_lines"),
            F.size("out").cast("long").alias("n_removed"),
        )
    )
