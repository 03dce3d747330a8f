"""Removing byte strings that occur more than once, wherever they start.

Every 200-byte window of every text is compared with every other, by content alone:

1. Of the 100-byte strings in a window, the one with the least hash is its anchor. Equal windows have
   equal anchors at equal offsets, so only places with the same anchor need comparing, about one per
   fifty bytes. All windows of an anchor together form its stretch, up to 300 bytes.
2. Stretches that occur twice are removed as they are. Where an anchor repeats in different
   stretches, at the edges of a repeated passage, one copy of each stretch goes on.
3. These stretches, aligned at their anchors, are sorted column by column: each round inserts the
   next symbol of every stretch, updating their order (the positional Burrows-Wheeler transform) and
   the common lengths of neighbours. Neighbours that agree in the last 200 columns share a window.

The column-wise construction runs on stretches and not on whole texts: over whole texts it needs as
many passes over the corpus as the longest text has bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.storage import materialize
from velocast.llm.word_arrays import byte_powers, mix, slices

LENGTH = 200
_ANCHOR = 100
_REACH = LENGTH - _ANCHOR
#: Stretches sorted at a time; those of one anchor stay together.
_STRETCHES = 20_000
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a slice of texts, and where each text starts and ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    return (np.frombuffer(texts.buffers()[2], np.uint8, size, int(bounds[0])) if size else np.zeros(0, np.uint8)), bounds - bounds[0]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per anchor: its hash, its stretch's hash, the text, and where anchor and stretch lie.

    ``copy`` is 0 for a stretch that is alone in its slice of texts, 1 for the first of several, 2 for the others.
    """
    for batch in batches:
        for start, end in slices(batch.column(1)):
            data, bounds = _bytes_of(batch.column(1).slice(start, end - start))
            if len(data) < LENGTH:
                continue
            powers, inverse = byte_powers(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
            hashes = mix((sums[_ANCHOR:] - sums[:-_ANCHOR]) * inverse[: len(data) - _ANCHOR + 1])
            # The first place of the least hash among _REACH + 1, by doubling the width.
            least, width = np.arange(len(hashes), dtype=np.int32), 1
            while width < _REACH + 1:
                step = min(width, _REACH + 1 - width)
                left, right = least[:-step], least[step:]
                least, width = np.where(hashes[left] <= hashes[right], left, right), width + step
            first = np.arange(len(least))
            doc = np.searchsorted(bounds, first, "right") - 1
            inside = first + LENGTH <= bounds[doc + 1]
            first, doc = first[inside], doc[inside]
            if not len(first):
                continue
            anchor = least[first].astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            low, high, anchor, doc = first[new], first[np.append(new[1:], len(first)) - 1], anchor[new], doc[new]
            place = ((anchor - low) << 8) | (high - low)
            stretch = mix((sums[high + LENGTH] - sums[low]) * inverse[low] + mix(place.astype(np.uint64)))
            _, earliest, kind, times = np.unique(stretch, return_index=True, return_inverse=True, return_counts=True)
            copy = np.where(times[kind] == 1, 0, np.where(earliest[kind] == np.arange(len(stretch)), 1, 2))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[anchor].view(np.int64)),
                    pa.array(stretch.view(np.int64)),
                    batch.column(0).slice(start, end - start).take(pa.array(doc)),
                    pa.array(((low - bounds[doc]) << 16) | place),
                    pa.array(copy, pa.int32()),
                ],
                names=["anchor", "stretch", "doc_id", "place", "copy"],
            )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, stretch and copy: which are removed whole, and which go on."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        anchor = table.column(0).to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        yield from _judge(table.slice(0, last))
        held = table.slice(last)
    if held is not None:
        yield from _judge(held)


def _judge(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    anchor, stretch, copy = (table.column(i).to_numpy() for i in (0, 1, 4))
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new = new_anchor | np.concatenate([[True], stretch[1:] != stretch[:-1]])
    twice = ~new | ~np.append(new[1:], True) | (copy > 0)
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
    compare = new & (kinds > 1) & (copy < 2)
    kept = pa.array(twice | compare)
    out = table.append_column("whole", pa.array(twice)).append_column("compare", pa.array(compare)).filter(kept)
    yield from out.drop_columns(["stretch", "copy"]).combine_chunks().to_batches()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of stretches, aligned so that the anchor starts at column ``_REACH``."""
    for batch in batches:
        rows = []
        for doc, text, places in zip(batch.column(0), batch.column(1), batch.column(2).to_pylist(), strict=True):
            data = (text.as_py() or "").encode()
            for at in places:
                low, before, span = at["place"] >> 16, (at["place"] >> 8) & 255, at["place"] & 255
                column = _REACH - before
                rows.append((at["anchor"], doc, low, column, data[low : low + span + LENGTH]))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64(), batch.schema.field(0).type, pa.int64(), pa.int32(), pa.binary()]
        columns[1] = [x.as_py() for x in columns[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["anchor", "doc_id", "low", "column", "bytes"]
        )


def shared_windows(symbols: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For aligned strings (rows): the columns where a window starts that another row has as well.

    Column by column, rows are sorted by their last symbols; ``since`` tells from which column on a
    row agrees with the one before it in that order.
    """
    rows, width = symbols.shape
    columns = np.ascontiguousarray(symbols.T)
    found = np.zeros((width, rows), bool)
    order, since = np.arange(rows), np.zeros(rows + 1, np.int32)
    since[0] = 1 << 30
    for c in range(width):
        symbol = columns[c][order]
        ranks = np.argsort(symbol, kind="stable")
        starts = np.empty(2 * rows, np.int64)
        starts[0], starts[2::2] = ranks[0], ranks[:-1] + 1
        starts[1::2] = ranks + 1
        # Between two rows that become neighbours, agreement is as late as the latest in between.
        agreed = np.maximum.reduceat(since, np.minimum(starts, rows))[::2]
        symbol = symbol[ranks]
        agreed[1:][symbol[1:] != symbol[:-1]] = c + 1
        agreed[0] = 1 << 30
        order, since = order[ranks], np.append(agreed, 0).astype(np.int32)
        if c >= length - 1:
            alike = np.flatnonzero(agreed <= c - length + 1)
            found[c - length + 1][order[alike]] = True
            found[c - length + 1][order[alike - 1]] = True
    return found.T


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated windows among stretches sorted by anchor."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        low, column = table.column(2).to_numpy(), table.column(3).to_numpy().astype(np.int64)
        symbols = np.full((len(low), LENGTH + _REACH), 255, np.uint8)  # no UTF-8 text has this byte
        for i, data in enumerate(table.column(4).to_pylist()):
            symbols[i, column[i] : column[i] + len(data)] = np.frombuffer(data, np.uint8)
        found = np.zeros((len(low), _REACH + 3), np.int8)
        found[:, 1:-1] = shared_windows(symbols)[:, : _REACH + 1]
        # A window with padding in it is no window of the text.
        start = np.arange(_REACH + 1)
        ends = column + pc.binary_length(table.column(4)).to_numpy() - LENGTH
        found[:, 1:-1] &= (start >= column[:, None]) & (start <= ends[:, None])
        edge = np.diff(found, axis=1)
        row, first = np.nonzero(edge == 1)
        _, last = np.nonzero(edge == -1)
        shift = low[row] - column[row]
        ids = table.column(1).combine_chunks()
        ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(row)), pa.array(first + shift), pa.array(last - 1 + shift + LENGTH)], names=["doc_id", "start", "end"]
        )

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows >= _STRETCHES:
            anchor = held.column(0).to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last:
                yield compare(held.slice(0, last))
                held = held.slice(last)
    if held is not None and held.num_rows:
        yield compare(held)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every byte inside a 200-byte string that starts anywhere else as well.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the bytes
    left, which may cut characters apart). Matches may overlap and lie in one text, but never cross
    texts; all are judged on the input, so no copy of a repeated string stays. Null and short texts
    stay as they are. Ids must be unique: rows that repeat an id are treated as that many texts, of
    which each loses what any of them repeats. An empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def schema(**fields) -> T.StructType:
        return T.StructType([T.StructField(n, t) for n, t in fields.items()])

    long, flag = T.LongType(), T.BooleanType()
    places = materialize(
        texts.mapInArrow(_anchors, schema(anchor=long, stretch=long, doc_id=id_type, place=long, copy=T.IntegerType()))
        # Copies known as such need not meet the others, so a passage in very many texts doesn't fill one task.
        .repartition(F.when(F.col("copy") == 2, F.xxhash64("doc_id", "place")).otherwise(F.col("anchor")))
        .sortWithinPartitions("anchor", "stretch", "copy")
        .mapInArrow(_repeated, schema(anchor=long, doc_id=id_type, place=long, whole=flag, compare=flag)),
        "repeated_anchors",
    )
    low = F.shiftright("place", 16)
    whole = places.where("whole").select("doc_id", low.alias("start"), (low + F.col("place").bitwiseAND(255) + LENGTH).alias("end"))
    stretches = places.where("compare").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("places"))
    edges = (
        texts.join(stretches, "doc_id")
        .select("doc_id", "text", "places")
        .mapInArrow(_cut, schema(anchor=long, doc_id=id_type, low=long, column=T.IntegerType(), bytes=T.BinaryType()))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_edges, schema(doc_id=id_type, start=long, end=long))
    )
    ranges = whole.union(edges).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data = (text.as_py() or "").encode()
                gone = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    for name, by in (("start", 1), ("end", -1)):
                        at = found.values.field(name).to_numpy()
                        np.add.at(gone, np.minimum(at, len(data)), by)
                gone = np.cumsum(gone)[:-1] > 0
                runs = int((np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1).sum())
                rows.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return (
        texts.join(ranges, "doc_id", "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(remove, schema(doc_id=id_type, n_bytes=long, n_removed=long, n_spans=long, kept=T.BinaryType()))
    )
