"""Exact token counts of every text and of its prefixes.

A token never crosses a word boundary of the tokenizer, so the tokens of a text up to the end
of a word are those up to the end of the word before plus the word's own. That recurrence gives the
count at every such prefix in one pass, each distinct word being tokenised once per worker. Questions
like "how much of this text fits into 512 tokens" are then lookups in the stored counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.tokenizing import WordMemory, has_rare_space, load_tokenizer, tokenizer_json, word_memory

_SLICE = 512
#: Marks a word that starts its text; the others carry the space or line break before them.
_FIRST = "\r"


def _plain(text: str) -> bool:
    """Whether single spaces and line breaks are the text's only white space, all between words."""
    return not (
        text == ""
        or text[0] in " \n"
        or text[-1] in " \n"
        or "  " in text
        or "\n\n" in text
        or " \n" in text
        or "\n " in text
        or "\t" in text
        or "\r" in text
        or "<|" in text  # may start a special token, which can hold anything
        or has_rare_space(text)
    )


def _words(text: str) -> tuple[list[str], np.ndarray]:
    """The words of a plain text as keys of the memory, and where each ends, in characters."""
    words, breaks = [], []
    for line in text.split("\n"):
        breaks.append(len(words))
        start, *rest = line.split(" ")
        words.append("\n" + start)
        words += rest
    words[0] = _FIRST + words[0][1:]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    lengths[breaks] -= 1
    return words, np.cumsum(lengths) - 1


def _spell(word: str) -> str:
    return word[1:] if word[0:1] == _FIRST else word if word[0:1] == "\n" else " " + word


def _by_library(tokenizer, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Prefix ends and counts of any text, at the word boundaries that the tokenizer reports."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    encoding = tokenizer.encode(text, add_special_tokens=False)
    n = len(encoding.ids)
    words = np.array([-1 if w is None else w for w in encoding.word_ids], np.int64)
    ends = np.array([e for _, e in encoding.offsets], np.int64)
    # Special tokens split a text into parts whose words are numbered from 0 again.
    last = np.flatnonzero(np.append(words[1:] != words[:-1], True)) if n else np.zeros(0, np.int64)
    ends, counts = ends[last], last + 1
    if len(ends) and ends[-1] != len(text):
        ends[-1] = len(text)
    # White space at the end of a text is cut otherwise than before a word, so no prefix ends in it.
    solid = [e == len(text) or not text[e - 1].isspace() for e in ends.tolist()]
    return ends[solid], counts[solid]


def _count_slice(texts: list[str], tokenizer, memory: WordMemory) -> tuple[list[np.ndarray], list[np.ndarray]]:
    split = [_words(t) if _plain(t) else None for t in texts]
    memory.learn(
        set().union(*[s[0] for s in split if s]),
        lambda new: map(len, tokenizer.encode_batch_fast([_spell(w) for w in new], add_special_tokens=False)),
    )
    ends, counts = [], []
    for text, found in zip(texts, split, strict=True):
        if found:
            words, end = found
            count = np.cumsum(np.fromiter(map(memory.__getitem__, words), np.int64, len(words)))
        else:
            end, count = _by_library(tokenizer, text)
        ends.append(end)
        counts.append(count)
    return ends, counts


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int32))


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token counts of each text and of its prefixes, as the tokenizers library gives them.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``prefix_ends`` (characters, ascending)
    and ``prefix_tokens`` (tokens up to there; the last is the whole text's). No special tokens are
    added; their strings inside a text are treated as the tokenizer file says. ``tokenizer_file``
    is a tokenizers JSON file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR.

    A null text counts as empty: 0 tokens and no prefixes. Repeated rows are counted each; an empty
    table gives no rows; further columns of ``docs`` are ignored. No row leaves its task.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_file, "byte_bpe_50k.json"))
    id_field = docs.schema[id_col]
    schema = T.StructType(
        [
            T.StructField("doc_id", id_field.dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("prefix_ends", T.ArrayType(T.IntegerType())),
            T.StructField("prefix_tokens", T.ArrayType(T.IntegerType())),
        ]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memory = load_tokenizer(content.value), word_memory(content.value, "counts")
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                texts = pc.fill_null(part.column(1), "")
                ends, counts = _count_slice(texts.to_pylist(), tokenizer, memory)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pc.binary_length(texts).cast(pa.int64()),
                        pa.array([int(c[-1]) if len(c) else 0 for c in counts], pa.int64()),
                        _lists(ends),
                        _lists(counts),
                    ],
                    names=schema.names,
                )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(count, schema)


def longest_prefix(budget: int) -> Column:
    """Characters of the longest stored prefix within ``budget`` tokens, from ``count_tokens``."""
    fitting = F.size(F.filter("prefix_tokens", lambda n: n <= budget))
    return F.coalesce(F.get("prefix_ends", fitting - 1), F.lit(0))


def tokens_up_to(chars: int) -> Column:
    """Tokens of the whole words within the first ``chars`` characters, from ``count_tokens``."""
    fitting = F.size(F.filter("prefix_ends", lambda end: end <= chars))
    return F.coalesce(F.get("prefix_tokens", fitting - 1), F.lit(0))
