"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from velocast.session import fresh_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder below ``spark.checkpoint.dir`` and reads it back.

    Later steps then start from files that survive the loss of an executor, and a value is
    computed once however many steps read it.
    """
    path = fresh_path(df.sparkSession, "corpus", name)
    schema = df.schema
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def materialize_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``materialize``, in buckets by ``key``: a join on it then moves only the other side.

    Spark keeps bucketing with a table's name, so the files are also listed in the catalog.
    """
    session = df.sparkSession
    table = f"corpus_{name}_{uuid.uuid4().hex}"
    buckets = int(session.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.option("compression", "zstd").option("path", fresh_path(session, "corpus", name))
    writer.bucketBy(buckets, key).saveAsTable(table)
    return session.table(table)
