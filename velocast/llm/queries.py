"""The corpus operators applied to the tables of a data folder, with production parameters.

Each function takes the session and the folder that holds ``documents.parquet`` and its companions,
and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.decontamination import find_benchmark_text
from velocast.llm.jaccard_join import near_duplicates
from velocast.llm.line_dedup import remove_repeated_lines
from velocast.llm.mixing import mix_sources
from velocast.llm.quality_classifier import score_quality
from velocast.llm.quality_rules import judge_quality
from velocast.llm.substring_dedup import remove_repeated_strings
from velocast.llm.token_counts import count_tokens
from velocast.llm.token_output import read_tokens, write_tokens
from velocast.llm.toxicity import score_toxicity
from velocast.llm.word_table import decode_ids, encode_texts

TOKEN_LIMIT = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tokens of every document, and whether they exceed a context of 512."""
    return count_tokens(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return judge_quality(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold text of benchmark items, and how much of it."""
    found = find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the written token files, with a checksum of its ids."""
    return token_index(_table(spark, folder, "documents"))


def token_index(docs: DataFrame) -> DataFrame:
    """Writes token files for ``docs`` and lists the documents found in them."""
    return read_tokens(docs.sparkSession, write_tokens(docs)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def _fold() -> Column:
    """A third of all ids, by their number 0 to 2; labels of fold 1 are held out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning, to measure it."""
    known = _table(spark, folder, "labels").where(_fold() != 1)
    return score_toxicity(_table(spark, folder, "documents"), known).select(
        "doc_id", (_fold() == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "log_ratio"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its 200-byte strings that occur elsewhere."""
    return remove_repeated_strings(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ids."""
    known = _table(spark, folder, "labels").where(_fold() != 1)
    scored = score_quality(_table(spark, folder, "documents"), known)
    return scored.withColumns({"held_out": _fold() == 1, "kept": F.col("score") >= 0.5})


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that appeared before it or earlier in it."""
    return remove_repeated_lines(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests of both."""
    return decode_ids(encode_texts(_table(spark, folder, "documents"))).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
