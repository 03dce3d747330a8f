"""Finding benchmark text in documents with one Aho-Corasick automaton.

Every ten-word window of every benchmark item goes into one automaton over word numbers; each
document's words run through it once, however many items there are. Matches are reported in
words and as byte ranges of the original text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.storage import materialize

WINDOW = 10
#: Benchmark text per automaton, which takes up to about 100 MB of a worker then. A larger benchmark
#: is searched in several blocks, one after the other.
BLOCK_BYTES = 1 << 20

# Lower-cases A-Z, keeps digits, lower case and all bytes of other characters, blanks the rest.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _automaton(items: list[tuple[str, str]], window: int):
    """The automaton, the number of each known word, and the items' ids."""
    import ahocorasick

    numbers: dict[bytes, int] = {}
    windows: dict[tuple[int, ...], set[int]] = {}
    names = sorted({name for name, _ in items})
    place = {name: i for i, name in enumerate(names)}
    for name, text in items:
        words = tuple(numbers.setdefault(w, len(numbers) + 1) for w in text.encode().translate(_FOLD).split())
        for at in range(max(1, len(words) - window + 1)) if words else ():
            windows.setdefault(words[at : at + window], set()).add(place[name])
    machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, found in windows.items():
        machine.add_word(words, (len(words), tuple(found)))
    if windows:
        machine.make_automaton()
    return machine if windows else None, numbers, names


def _search(text: bytes, machine, numbers: dict[bytes, int]) -> tuple[int, np.ndarray | None, set[int]]:
    """Number of words, which of them are hit, and the items found."""
    words = text.translate(_FOLD).split()
    hit, found = None, set()
    if machine is not None and words:
        for end, (length, items) in machine.iter(tuple(map(numbers.get, words, repeat(0)))):
            if hit is None:
                hit = np.zeros(len(words), bool)
            hit[end - length + 1 : end + 1] = True
            found.update(items)
    return len(words), hit, found


def _byte_spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as byte ranges of the original text."""
    inside = np.frombuffer(text.translate(_FOLD), np.uint8) != 32
    edge = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    run = np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))
    return [
        {"start": int(starts[a]), "end": int(ends[b - 1])}
        for a, b in zip(np.flatnonzero(run == 1), np.flatnonzero(run == -1), strict=True)
    ]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Which words of each document repeat ``window`` consecutive words of a benchmark item.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased; an item
    of fewer words than ``window`` is searched as a whole. Returns ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any match), ``items`` (ids of the items found, as sorted strings) and
    ``spans`` (matched byte ranges of the UTF-8 text).

    Null texts have no words, on either side; an item without an id is reported as ''; repeated
    items count once, repeated documents each; an empty benchmark finds nothing; an empty table
    gives no rows. Other columns are ignored. Each document is read once per benchmark block.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"),
        F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("text"),
    ).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("hit_words", T.BinaryType()),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("spans", _SPANS),
        ]
    )

    def searched(found: DataFrame, block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([(r["item"], r["text"]) for r in own])
        last = block == blocks - 1

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            machine, numbers, names = _automaton(sent.value, window)
            for batch in batches:
                rows = []
                known = batch.schema.names
                before = batch.column(known.index("hit_words")).to_pylist() if "hit_words" in known else repeat(None)
                listed = batch.column(known.index("items")).to_pylist() if "items" in known else repeat(None)
                texts = pc.fill_null(batch.column(1), "").cast(pa.binary())
                for text, old, old_items in zip(texts, before, listed):
                    text = text.as_py()
                    n, hit, found = _search(text, machine, numbers)
                    if old:
                        old = np.unpackbits(np.frombuffer(old, np.uint8), count=n).astype(bool)
                        hit = old if hit is None else hit | old
                    ids = sorted({names[i] for i in found} | set(old_items or ()))
                    spans = _byte_spans(text, hit) if last and hit is not None else []
                    if hit is None:
                        rows.append((n, 0, None, ids, spans))
                    else:
                        rows.append((n, int(hit.sum()), np.packbits(hit).tobytes(), ids, spans))
                columns = list(zip(*rows, strict=True)) or [()] * 5
                spans = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string()), spans]
                texts = pa.nulls(batch.num_rows, pa.string()) if last else batch.column(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), texts, *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], names=schema.names
                )

        return found.mapInArrow(search, schema)

    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    for block in range(blocks):
        found = searched(found if block == 0 else materialize(found, "benchmark_hits"), block)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "items",
        "spans",
    )
