"""From raw documents to training tokens: the stages in the order in which they run.

Each stage takes what its predecessor kept. All but the last return the columns of the documents
table; the last writes token files and lists the documents in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.decontamination import find_benchmark_text
from velocast.llm.jaccard_join import near_duplicates
from velocast.llm.mixing import mix_sources
from velocast.llm.quality_rules import judge_quality
from velocast.llm.queries import token_index
from velocast.llm.storage import materialize


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``; a null id equals another."""
    chosen = ids.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen_id"]), "left_semi")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Rows with the same id stay if one of them passes."""
    return _with_ids(docs, judge_quality(docs).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, that with the smallest id.

    Rows equal in id and text stay once; documents without an id stay if one of them is alone.
    """
    groups = near_duplicates(docs)
    first = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id")))
    return _with_ids(docs, first).dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any window of a benchmark item. Rows with the same id stay if one is clean."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with_ids(docs, find_benchmark_text(docs, benchmark).where("n_hit = 0"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    taken = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    return (
        docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"]))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(*[docs[c] for c in docs.columns])
    )


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents: where each lies in them, and a checksum of its ids."""
    return token_index(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``, each to the files its predecessor wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
