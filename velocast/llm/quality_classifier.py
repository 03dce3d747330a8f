"""Quality scores by co-training two views of a document: its text and its metadata.

Each view has a classifier of its own. In every round, a view labels the documents of an unlabelled
pool that it is sure about, and the other view learns from them. In the end, a third
classifier weighs the two views' log-odds against the known labels, so that a view that tells
little counts little.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.logistic import fit_logistic, probability
from velocast.llm.quality_rules import text_counts
from velocast.llm.storage import materialize

#: Labelled documents to learn from, and unlabelled ones to label in turn, chosen by a hash of the id.
TRAIN_DOCS = 20_000
POOL_DOCS = 20_000
ROUNDS = 3
#: A view labels documents of the pool of which it is at least this sure.
SURE = 0.97
_SOURCE_SLOTS, _LANG_SLOTS = 64, 16
_TEXT_VIEW = ["symbol_rate", "repeat_rate", "duplicate_line_rate", "mean_word_chars", "log_words"]


def _views(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str, chars_col: str) -> DataFrame:
    counts = text_counts(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(text_col).cast("string").alias("text"),
            F.pmod(F.xxhash64(F.col(source_col).cast("string")), F.lit(_SOURCE_SLOTS)).cast("int").alias("source_slot"),
            F.pmod(F.xxhash64(F.col(lang_col).cast("string")), F.lit(_LANG_SLOTS)).cast("int").alias("lang_slot"),
            F.log1p(F.greatest(F.coalesce(F.col(chars_col).cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_chars"),
        )
    )
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return counts.select(
        "doc_id",
        (F.col("n_symbols") / words).alias("symbol_rate"),
        (F.col("n_repeat_words") / words).alias("repeat_rate"),
        (F.col("n_dup_lines") / lines).alias("duplicate_line_rate"),
        F.least(F.col("word_chars") / words, F.lit(30.0)).alias("mean_word_chars"),
        F.log1p("n_words").alias("log_words"),
        "log_chars",
        "source_slot",
        "lang_slot",
    )


def _metadata(sample) -> np.ndarray:
    """The metadata view as an array: length, then a column per source slot and language slot."""
    slots = [np.eye(n)[sample[c].to_numpy(int)] for c, n in (("source_slot", _SOURCE_SLOTS), ("lang_slot", _LANG_SLOTS))]
    return np.column_stack([sample["log_chars"], *slots])


def _co_train(views: list[np.ndarray], labels: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Coefficients of both views and of their combination; ``labels`` is -1 where unknown."""
    known = labels >= 0
    taught = [labels.copy(), labels.copy()]
    for _ in range(ROUNDS):
        models = [fit_logistic(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught, strict=True)]
        for own, other in ((0, 1), (1, 0)):
            p = probability(views[own], models[own])
            taught[other] = np.where(known, labels, np.where(p >= SURE, 1, np.where(p <= 1 - SURE, 0, -1)))
    models = [fit_logistic(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught, strict=True)]
    odds = np.column_stack([v @ m[:-1] + m[-1] for v, m in zip(views, models, strict=True)])
    return models, fit_logistic(odds[known], labels[known])


def _sum(weights: np.ndarray, columns: list[Column]) -> Column:
    total = F.lit(float(weights[-1]))
    for w, c in zip(weights[:-1], columns, strict=True):
        total = total + float(w) * c
    return total


def _sigmoid(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    chars_col: str = "n_chars",
    label_col: str = "quality",
) -> DataFrame:
    """``doc_id``, ``text_score``, ``metadata_score`` and ``score`` (0 to 1, higher: better).

    ``labels`` holds ids and labels (1 good, 0 bad) to learn from. Null texts are empty; null
    languages and sources are values of their own; a null length is 0; rows of ``labels`` with nulls
    are ignored; without both classes, every score is 0.5. Repeated rows are scored alike; an
    empty table gives no rows; other columns are ignored.
    """
    views = materialize(_views(docs, id_col, text_col, lang_col, source_col, chars_col), "quality_views")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCS)
    order = F.xxhash64("doc_id", F.lit("pool"))
    pool = views.join(known, "doc_id", "left_anti").orderBy(order, "doc_id").limit(POOL_DOCS).withColumn("label", F.lit(-1))
    sample = views.join(F.broadcast(chosen), "doc_id").limit(2 * TRAIN_DOCS).unionByName(pool).toPandas()
    (text, metadata), both = _co_train(
        [sample[_TEXT_VIEW].to_numpy(float), _metadata(sample)], sample["label"].to_numpy(int)
    )
    by_source = F.array(*[F.lit(float(w)) for w in metadata[1 : 1 + _SOURCE_SLOTS]])
    by_lang = F.array(*[F.lit(float(w)) for w in metadata[1 + _SOURCE_SLOTS : -1]])
    odds = views.select(
        "doc_id",
        _sum(text, [F.col(c) for c in _TEXT_VIEW]).alias("text_odds"),
        (
            float(metadata[0]) * F.col("log_chars") + F.get(by_source, "source_slot") + F.get(by_lang, "lang_slot") + float(metadata[-1])
        ).alias("metadata_odds"),
    )
    return odds.select(
        "doc_id",
        _sigmoid(F.col("text_odds")).alias("text_score"),
        _sigmoid(F.col("metadata_odds")).alias("metadata_score"),
        _sigmoid(_sum(both, [F.col("text_odds"), F.col("metadata_odds")])).alias("score"),
    )
