"""Toxicity scores from two Kneser-Ney language models of word pairs, one per class.

Each model gives every word a probability after the word before it. A pair's discounted count in its class is
added to what the word itself is worth there, and a word's to its shared count in the whole corpus. Words
count by continuation: by the distinct words that they follow in each document, not by occurrences. An
expression that neither class has seen thus favours neither, and a rare one only little. A text's score is
the difference of the two log-likelihoods per word, calibrated to 0 to 1 on texts that the models compared
had not learned from.

All counts are tables, keyed by 64-bit hashes. Only pairs and words that tell the classes apart are
sent to the tasks; they come from the training texts, whose number is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.logistic import fit_logistic
from velocast.llm.storage import materialize
from velocast.llm.word_arrays import BY_PUNCTUATION, cut_words, mix, slices

#: Labelled documents per class that the models learn from; they are chosen by a hash of the id.
TRAIN_DOCS = 20_000
#: Taken off every count of a class and given to the shared counts.
DISCOUNT = 2
#: Weight of the shared counts, as a multiple of a class's own.
PRIOR = 2.0
#: Log ratios up to this far from 0 count as 0, others by what exceeds it: languages and topics are
#: never spread over the classes quite evenly, and their everyday words would add up.
MARGIN = 0.7
#: Parts of the training texts; each is scored by models of the others to calibrate the scores.
FOLDS = 5

_PER_DOC = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class _Said:
    """The words of texts in their order: text number, word and the pair that it ends."""

    doc: np.ndarray
    word: np.ndarray
    pair: np.ndarray

    def once(self) -> np.ndarray:
        """Where each text has each of its pairs for the first time."""
        return np.unique(mix(self.pair.view(np.uint64) + self.doc.astype(np.uint64) * _PER_DOC), return_index=True)[1]


def _said(texts: pa.Array) -> _Said:
    words = cut_words(texts, BY_PUNCTUATION)
    word = words.hashes()
    before = np.concatenate([np.zeros(1, np.uint64), word])[: len(word)]
    before[np.flatnonzero(np.diff(words.doc, prepend=-1))] = 0  # a text's first word follows its start
    return _Said(words.doc, word.view(np.int64), mix(word + mix(before + _PER_DOC)).view(np.int64))


def _places(items: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` are in the sorted ``items``; their number for those that aren't."""
    at = np.searchsorted(items, wanted)
    return np.where(np.append(items, 0)[at] == wanted, at, len(items)) if len(items) else at


def _corpus_counts(batches: Iterator[pa.RecordBatch], pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Continuations of each word, and documents with each of ``pairs`` (sorted)."""
    for batch in batches:
        words, held = [], np.zeros(len(pairs) + 1, np.int64)
        for start, end in slices(batch.column(0)):
            said = _said(batch.column(0).slice(start, end - start))
            once = said.once()
            words.append(np.unique(said.word[once], return_counts=True))
            held += np.bincount(_places(pairs, said.pair[once]), minlength=len(held))
        if words:
            item, n = (np.concatenate(c) for c in zip(*words, strict=True))
            item, place = np.unique(item, return_inverse=True)
            found = np.flatnonzero(held[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([item, pairs[found]])),
                    pa.array(np.arange(len(item) + len(found)) < len(item)),
                    pa.array(np.concatenate([np.bincount(place, n, len(item)).astype(np.int64), held[found]])),
                ],
                names=["item", "is_word", "n"],
            )


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each pair, per part of the training texts."""
    for batch in batches:
        parts = batch.column(1).to_numpy()
        for start, end in slices(batch.column(0)):
            said = _said(batch.column(0).slice(start, end - start))
            once = said.once()
            part, pair, word = parts[start:end][said.doc[once]], said.pair[once], said.word[once]
            _, first, n = np.unique(mix(pair.view(np.uint64) + part.astype(np.uint64) * _PER_DOC), return_index=True, return_counts=True)
            columns = [pair[first], word[first], part[first].astype(np.int32), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pair", "word", "part", "n"])


def _without(label: int, fold: int) -> Column:
    """A class's count in all folds but one; in all of them if there is no such fold."""
    return sum((F.col(f"n_{2 * f + label}") for f in range(FOLDS) if f != fold), F.lit(0))


def _beyond_margin(ratio: Column) -> Column:
    return F.signum(ratio) * F.greatest(F.abs(ratio) - MARGIN, F.lit(0.0))


def _log_ratios(counts: DataFrame, corpus: DataFrame) -> DataFrame:
    """``item`` and ``r_0`` to ``r_5``: log P(toxic) - log P(ordinary) by the models without each fold, then by all.

    A pair that isn't listed counts as its word does, and a word that isn't listed as 0.
    """
    models, parts = range(FOLDS + 1), [f"n_{i}" for i in range(2 * FOLDS)]
    words = materialize(counts.groupBy("word").agg(*[F.sum(p).alias(p) for p in parts]), "toxicity_words")
    sizes = words.agg(*[F.coalesce(F.sum(_without(c, k)), F.lit(0)).alias(f"size_{c}_{k}") for c in (0, 1) for k in models]).first()
    total = max(corpus.where("is_word").agg(F.sum("n")).first()[0] or 0, 1)

    def own(label: int, fold: int) -> Column:
        return F.greatest(_without(label, fold) - DISCOUNT, F.lit(0)) / float(max(sizes[f"size_{label}_{fold}"], 1))

    # How much likelier than in the corpus each class makes a word.
    shared = F.col("shared") / float(total)
    lifts = {f"lift_{c}_{k}": own(c, k) / shared + PRIOR for c in (0, 1) for k in models}
    in_corpus = corpus.where("is_word").select(F.col("item").alias("word"), F.col("n").alias("shared"))
    words = materialize(words.join(in_corpus, "word").select("word", *[v.alias(k) for k, v in lifts.items()]), "toxicity_lifts")
    by_word = words.select(
        F.col("word").alias("item"), *[_beyond_margin(F.log(f"lift_1_{k}") - F.log(f"lift_0_{k}")).alias(f"r_{k}") for k in models]
    ).where(" or ".join(f"r_{k} != 0" for k in models))
    pairs = counts.join(corpus.where("not is_word").select(F.col("item").alias("pair"), F.col("n").alias("shared")), "pair").join(words, "word")
    of_pair = [F.log(own(1, k) / shared + F.col(f"lift_1_{k}")) - F.log(own(0, k) / shared + F.col(f"lift_0_{k}")) for k in models]
    return by_word.union(pairs.select("pair", *[_beyond_margin(r) for r in of_pair]))


class _Ratios:
    """Log ratios of pairs and words as arrays sorted by hash."""

    def __init__(self, table: pa.Table, columns: list[str]):
        items = table["item"].to_numpy()
        order = np.argsort(items)
        self.items = items[order]
        self.ratios = np.stack([np.append(table[c].to_numpy()[order], 0).astype(np.float32) for c in columns])

    def per_word(self, texts: pa.Array, folds: np.ndarray | None = None) -> np.ndarray:
        """The mean over each text's words; ``folds`` names the row of ratios for each text."""
        said = _said(texts)
        at = _places(self.items, said.pair)
        other = np.flatnonzero(at == len(self.items))
        at[other] = _places(self.items, said.word[other])
        ratios = self.ratios[0 if folds is None else folds[said.doc], at]
        return np.bincount(said.doc, ratios, len(texts)) / np.maximum(np.bincount(said.doc, minlength=len(texts)), 1)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """``doc_id``, ``log_ratio`` (per word) and ``score`` (0 to 1) of every text.

    ``labels`` holds the ids and labels (1 toxic, 0 ordinary) to learn from; up to ``TRAIN_DOCS`` of
    each class are used, and both classes weigh the same. Only texts enter a score. Null and empty texts get a
    log ratio of 0; rows of ``labels`` with a null id or label are ignored; repeated rows are scored alike;
    without labels of both classes all scores are 0.5. An empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    ordinary, toxic = (
        known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCS) for label in (0, 1)
    )
    # Equal texts share a fold, so that no model is tested on what it has learned.
    part = (2 * F.pmod(F.xxhash64("text"), F.lit(FOLDS)) + F.col("label")).cast("int").alias("part")
    training = materialize(texts.join(F.broadcast(ordinary.union(toxic)), "doc_id").select("text", part), "toxicity_training")
    counts = materialize(
        training.mapInArrow(_class_counts, "pair long, word long, part int, n long")
        .groupBy("pair")
        .agg(F.first("word").alias("word"), *[F.sum(F.when(F.col("part") == i, F.col("n")).otherwise(0)).alias(f"n_{i}") for i in range(2 * FOLDS)]),
        "toxicity_pairs",
    )
    # Other pairs vanish with the discount.
    frequent = counts.where(F.greatest(_without(0, FOLDS), _without(1, FOLDS)) > DISCOUNT).select("pair").toArrow()
    pairs = sent(np.sort(frequent["pair"].to_numpy()))
    corpus = (
        texts.select("text")
        .mapInArrow(lambda batches: _corpus_counts(batches, pairs.value), "item long, is_word boolean, n long")
        .groupBy("item", "is_word")
        .agg(F.sum("n").alias("n"))
    )
    found = _log_ratios(counts, materialize(corpus, "toxicity_corpus")).toArrow()
    by_fold = sent(_Ratios(found, [f"r_{k}" for k in range(FOLDS)]))
    by_all = sent(_Ratios(found, [f"r_{FOLDS}"]))

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(1).to_numpy()
            for start, end in slices(batch.column(0)):
                ratios = by_fold.value.per_word(batch.column(0).slice(start, end - start), parts[start:end] // 2)
                yield pa.RecordBatch.from_arrays([pa.array(ratios), pa.array(parts[start:end] % 2)], names=["ratio", "label"])

    held = training.mapInArrow(left_out, "ratio double, label int").toArrow()
    # Ratios per word are small; in hundredths, the ridge hardly weighs on them.
    slope, offset = fit_logistic(100 * held["ratio"].to_numpy()[:, None], held["label"].to_numpy()).tolist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = [np.zeros(0)]
            for start, end in slices(batch.column(1)):
                ratios.append(by_all.value.per_word(batch.column(1).slice(start, end - start)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(ratios))], names=["doc_id", "log_ratio"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("log_ratio", T.DoubleType())])
    return texts.mapInArrow(score, schema).withColumn("score", 1 / (1 + F.exp(-(100 * slope * F.col("log_ratio") + offset))))
