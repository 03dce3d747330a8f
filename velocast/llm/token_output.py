"""Token ids on disk, compressed by Re-Pair grammars that allow random access.

Documents are written in ascending id order. Each block of up to ``BLOCK_IDS`` token ids carries its
own grammar: pairs of symbols that occur often become new symbols, again and again. With the
expansion length of every rule stored, a reader finds any token of a block without decoding what
comes before it.

File format: a Parquet table, one row per block. ``shard`` and ``block`` order the blocks;
``start`` is the number of ids before the block in its shard; ``doc_ids`` and ``doc_tokens`` list the
documents and their lengths; ``symbols`` holds 3-byte little-endian symbols as two planes (all low
16-bit halves, then all high bytes); ``rules`` holds a pair of 4-byte symbols per rule, numbered on
from ``first_rule``; ``rule_tokens`` holds the expansion length of each rule in 4 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.tokenizing import MEMORY, WordMemory, has_rare_space, load_tokenizer, tokenizer_json, word_memory
from velocast.session import fresh_path

BLOCK_IDS = 1 << 20
#: A pair becomes a rule if it occurs at least this often in its block.
MIN_PAIRS = 12
ROUNDS = 6
_TABLE_BITS = 19
_SLICE = 256

#: Text of ASCII and the accented letters of Latin-1, which normalisation leaves as they are but for their case.
_PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
#: The tokenizer file's own pattern for such text in lower case.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t\n\r a-z0-9ß-öø-ÿ]+")


class _PieceIds(dict):
    """The ids of each piece of plain text met so far, as 32-bit numbers; new ones are looked up when asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.model = tokenizer.model
        # The model sees bytes as characters of their own.
        letters = [chr(c) for c in range(0xDF, 0x100) if chr(c).isalpha()]
        self.as_bytes = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = np.array([t.id for t in self.model.tokenize(piece.translate(self.as_bytes))], "<u4").tobytes()
        return ids


@lru_cache(maxsize=4)
def _piece_ids(content: str) -> _PieceIds:
    """The pieces that all tasks of a Python worker share."""
    return _PieceIds(load_tokenizer(content))


def _encode(texts: list[str], tokenizer, pieces: _PieceIds, memory: WordMemory) -> list[bytes]:
    """The ids of each text: plain text piece by piece, other text word by word where white space allows."""
    if len(pieces) > MEMORY:
        pieces.clear()

    def plain(text: str) -> bytes | None:
        if _PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(pieces.__getitem__, _PIECES.findall(text.lower())))
        return None

    def whole(some: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]

    def encode(words: list[str]) -> list[bytes]:
        found = [plain(w) for w in words]
        others = iter(whole([w for w, ids in zip(words, found, strict=True) if ids is None]))
        return [next(others) if ids is None else ids for ids in found]

    encoded = [plain(t) for t in texts]
    split = {i: t.split() for i, t in enumerate(texts) if encoded[i] is None and not has_rare_space(t)}
    memory.learn(set().union(*split.values()), encode)
    for i, ids in enumerate(encoded):
        if ids is None:
            encoded[i] = b"".join(map(memory.__getitem__, split[i])) if i in split else whole([texts[i]])[0]
    return encoded


def compress(ids: np.ndarray, first_rule: int, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (pairs of symbols) for ``ids``; no rule reaches past an ``end_id``."""
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    number = first_rule
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        holder = np.zeros(1 << _TABLE_BITS, np.uint64)
        holder[slot] = pairs  # of pairs that share a slot, one is counted in this round
        own = (holder[slot] == pairs) & (symbols[:-1] != end_id)
        often = np.flatnonzero(np.bincount(slot[own], minlength=len(holder)) >= MIN_PAIRS)
        if not len(often):
            break
        rule = np.zeros(len(holder), np.uint32)
        rule[often] = np.arange(number, number + len(often), dtype=np.uint32)
        at = np.flatnonzero(own & (rule[slot] > 0))
        # Of overlapping pairs, every other one is replaced, from the left.
        order = np.arange(len(at))
        fresh = np.concatenate([[True], np.diff(at) != 1])
        at = at[(order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0]
        symbols[at] = rule[slot[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([holder[often] >> np.uint64(32), holder[often] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        number += len(often)
    return symbols, np.concatenate(rules)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to; a rule only uses symbols from before its own round."""
    lengths = np.zeros(len(rules), np.uint32)
    while (open_ := np.flatnonzero(lengths == 0)).size:
        sides = rules[open_].astype(np.int64) - first_rule
        known = np.where(sides < 0, 1, lengths[np.maximum(sides, 0)])
        lengths[open_] = np.where((known > 0).all(1), known.sum(1), 0)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (is_rule := symbols >= first_rule).any():
        width = 1 + is_rule.astype(np.int64)
        at = (np.cumsum(width) - width)[is_rule]
        pair = rules[symbols[is_rule] - first_rule]
        symbols = np.repeat(symbols, width)
        symbols[at], symbols[at + 1] = pair[:, 0], pair[:, 1]
    return symbols


def expand_range(
    symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int, start: int, end: int
) -> np.ndarray:
    """The ids from ``start`` to before ``end``, decoding only the symbols that cover them."""
    width = np.ones(len(symbols), np.int64)
    is_rule = symbols >= first_rule
    width[is_rule] = lengths[symbols[is_rule] - first_rule]
    ends = np.cumsum(width)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    offset = start - (ends[first] - width[first]) if first < len(ends) else 0
    return expand(symbols[first:last], rules, first_rule)[offset : offset + end - start]


def _pack(symbols: np.ndarray) -> bytes:
    return (symbols & 0xFFFF).astype("<u2").tobytes() + (symbols >> 16).astype(np.uint8).tobytes()


def unpack(data: bytes) -> np.ndarray:
    n = len(data) // 3
    return np.frombuffer(data, "<u2", n).astype(np.uint32) | np.frombuffer(data, np.uint8, n, 2 * n).astype(np.uint32) << 16


def write_tokens(
    docs: DataFrame,
    path: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> str:
    """Tokenises every text, appends ``end_id`` and writes the ids to ``path``; returns the path.

    The tokenizer is a tokenizers JSON file, by default word_bpe_49k.json in the folder
    TOKENIZER_DIR; no special tokens are added. Without ``path``, a new folder below
    spark.checkpoint.dir is used. Null texts are empty: they give the end id alone. Null ids come
    first; repeated ids follow one another, ordered by a hash of their texts. An empty table gives an
    empty file. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = path or fresh_path(spark, "corpus", "tokens")
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer_file, "word_bpe_49k.json"))
    schema = T.StructType(
        [
            T.StructField("shard", T.IntegerType()),
            T.StructField("block", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(docs.schema[id_col].dataType)),
            T.StructField("doc_tokens", T.ArrayType(T.IntegerType())),
            T.StructField("first_rule", T.IntegerType()),
            T.StructField("rules", T.BinaryType()),
            T.StructField("rule_tokens", T.BinaryType()),
            T.StructField("symbols", T.BinaryType()),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memory = load_tokenizer(content.value), word_memory(content.value, "ids")
        pieces, first_rule = _piece_ids(content.value), tokenizer.get_vocab_size()
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        names, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            symbols, rules = compress(np.frombuffer(b"".join(parts), "<u4"), first_rule, end_id)
            values = [shard, block, start, size, pa.concat_arrays(names), [len(p) // 4 for p in parts], first_rule]
            values += [rules.astype("<u4").tobytes(), rule_lengths(rules, first_rule).astype("<u4").tobytes(), _pack(symbols)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), None, pa.list_(pa.int32()), pa.int32(), *[pa.binary()] * 3]
            columns = [
                pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) if k is None else pa.array([v], k)
                for v, k in zip(values, kinds, strict=True)
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                encoded = _encode(pc.fill_null(part.column(1), "").to_pylist(), tokenizer, pieces, memory)
                names.append(part.column(0))
                parts += [ids + end for ids in encoded]
                size += sum(map(len, encoded)) // 4 + len(encoded)
                if size >= BLOCK_IDS:
                    yield packed()
                    block, start = block + 1, start + size
                    names, parts, size = [], [], 0
        if parts:
            yield packed()

    ordered = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    tie = F.xxhash64("text")
    (
        ordered.repartitionByRange("doc_id", tie)
        .sortWithinPartitions("doc_id", tie)
        .mapInArrow(blocks, schema)
        .write.option("compression", "zstd")
        .parquet(path)
    )
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds 32-bit little-endian numbers.
    """
    table = spark.read.parquet(path)
    # One row per shard: their number is that of the writing job's tasks.
    shards = table.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("before"))
    schema = T.StructType(
        [
            T.StructField("doc_id", table.schema["doc_ids"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(i)[at] for i, name in enumerate(batch.schema.names)}
                rules = np.frombuffer(row["rules"].as_py(), "<u4").reshape(-1, 2)
                ids = expand(unpack(row["symbols"].as_py()), rules, row["first_rule"].as_py()).astype("<u4")
                lengths = row["doc_tokens"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                cuts = pa.array(np.concatenate([[0], ends * 4]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].values,
                        pa.array(row["before"].as_py() + row["start"].as_py() + ends - lengths),
                        pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), len(lengths), [None, cuts.buffers()[1], pa.py_buffer(ids.tobytes())]),
                    ],
                    names=schema.names,
                )

    return table.join(F.broadcast(offsets), "shard").mapInArrow(documents, schema)
