"""Near-duplicate documents: an exact Jaccard join on word shingles, as connected groups.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
``PERCENT``. The join finds every such link between different sets without comparing all pairs:

1. Documents with equal sets form one class; one representative goes on.
2. Sets that are similar enough must share one of their first ``n - 0.8 n + 1`` shingles in any fixed
   order. Shingles found to be common come last in it, so that a passage in many documents makes no
   candidates of them. Rows of (shingle, set size, set) sorted together form tiles of
   documents of similar size.
3. A bitmap of hashed shingles per set bounds the overlap of a pair from above; the exact
   intersection of sorted shingle arrays decides about pairs that pass.
4. Documents already connected need no further comparison. So a tile of many near-copies links them
   to one of its members first, then each to the one it resembles most, and afterwards compares only
   members of different groups. Members whose bitmaps allow no link in their tile leave it before that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.components import connect
from velocast.llm.key_filter import possible_matches
from velocast.llm.storage import materialize, materialize_by
from velocast.llm.word_arrays import BY_SPACE, cut_words, mix, slices

SHINGLE = 5
PERCENT = 80
#: Members of a tile that are all paired at once; larger tiles link through one member first.
SMALL_TILE = 6
#: Common shingles that are put last; the number bounds what is sent around, not the result.
COMMON = 500_000
#: How much wider bitmaps are for members of large tiles that may still need comparing one by one.
WIDER = 8
_COMMON_BITS = 24
_CHUNK = 3_000_000
_STEPS = mix(np.arange(101, 101 + SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = cut_words(texts, BY_SPACE)
    hashes, counts = words.hashes(), np.bincount(words.doc, minlength=words.n_docs)
    padded = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(SHINGLE):
        runs += padded[i : i + len(hashes)] * _STEPS[i]
    runs = mix(runs)
    out, at = [], 0
    for n in counts:
        if n >= SHINGLE:
            out.append(np.unique(runs[at : at + n - SHINGLE + 1]))
        elif n:
            out.append(mix((hashes[at : at + n] * _STEPS[:n]).sum(keepdims=True) + np.uint64(n) * _STEPS[SHINGLE]))
        else:
            out.append(runs[:0])
        at += n
    return out


def bitmap(shingles: np.ndarray, wider: int = 1) -> bytes:
    """A bit per hash value, set if an odd number of shingles has it; longer for larger sets.

    Two bitmaps differ in no more bits than the sets differ in shingles; the wider they are, the closer
    both numbers come.
    """
    bits = wider * max(64, 1 << int(len(shingles)).bit_length())
    flags = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flags.astype(np.uint8), bitorder="little").tobytes()


def overlap_bound(a: bytes, b: bytes, n_a: int, n_b: int) -> int:
    """The most shingles that two sets can share, from their bitmaps and sizes."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) > len(y):
        x, y = y, x
    folded = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)  # the bitmap of the larger set at the smaller width
    return (n_a + n_b - int(np.bitwise_count(x ^ folded).sum())) // 2


def _similar(shared: int, n_a: int, n_b: int) -> bool:
    return 100 * shared >= PERCENT * (n_a + n_b - shared)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, hash and bitmap of every set; now and then a row with the shingles common so far."""
    seen, held, size = set(), [], 0

    def common() -> np.ndarray:
        every = np.sort(np.concatenate([*held, np.zeros(0, np.uint64)]))
        third = every[2:][every[2:] == every[:-2]]
        return np.unique(third).view(np.int64)

    def rows(ids: pa.Array, sizes, sets, bitmaps, shared) -> pa.RecordBatch:
        columns = [ids, pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(bitmaps, pa.binary())]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(shared, pa.list_(pa.int64()))], names=["doc_id", "n", "set", "bitmap", "common"]
        )

    id_type = None
    for batch in batches:
        id_type = batch.schema.field(0).type
        for start, end in slices(batch.column(1)):
            sets = shingle_sets(batch.column(1).slice(start, end - start))
            names = [_set_name(s) for s in sets]
            yield rows(batch.column(0).slice(start, end - start), [len(s) for s in sets], names, map(bitmap, sets), [None] * len(sets))
            for name, shingles in zip(names, sets, strict=True):
                if name not in seen:
                    seen.add(name)
                    held.append(shingles)
                    size += len(shingles)
            if size > _CHUNK:
                yield rows(pa.nulls(1, id_type), [None], [None], [None], [common()])
                seen, held, size = set(), [], 0
    if held:
        yield rows(pa.nulls(1, id_type), [None], [None], [None], [common()])


def _order(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Shingles as numbers whose order puts common ones last."""
    late = common[(shingles >> np.uint64(64 - _COMMON_BITS)).astype(np.int64)]
    return (shingles >> np.uint64(1)) | (late.astype(np.uint64) << np.uint64(63))


def _prefixes(common) -> callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << _COMMON_BITS, bool)
        flags[common.value] = True
        seen: set[int] = set()
        for batch in batches:
            for start, end in slices(batch.column(0)):
                keys, names, sizes = [], [], []
                for shingles in shingle_sets(batch.column(0).slice(start, end - start)):
                    n = len(shingles)
                    name = _set_name(shingles)
                    if not n or name in seen:
                        continue
                    seen.add(name)
                    length = n - (PERCENT * n + 99) // 100 + 1
                    order = _order(shingles, flags)
                    prefix = np.sort(np.partition(order, length - 1)[:length])
                    keys.append(prefix)
                    names.append(name)
                    sizes.append(n)
                if len(seen) > 1_000_000:
                    seen.clear()
                repeats = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)),
                        pa.array(np.repeat(np.array(sizes, np.int64), repeats)),
                        pa.array(np.repeat(np.array(names, np.int64), repeats)),
                    ],
                    names=["key", "size", "set"],
                )

    return emit


def _tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by key, size and set; members of large tiles as they are.

    A row with ``key`` is a member of a large tile, one without is a pair.
    """

    def result(key, a, b, size) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(key, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(size, pa.int64())],
            names=["key", "a", "b", "size"],
        )

    def tiles(key: np.ndarray, n: np.ndarray, name: np.ndarray) -> Iterator[pa.RecordBatch]:
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (name[1:] != name[:-1])]) if len(key) else np.zeros(0, bool)
        key, n, name = key[fresh], n[fresh], name[fresh]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        members = np.diff(np.append(starts, len(key)))
        small = np.repeat(members <= SMALL_TILE, members)
        at, a, b = np.flatnonzero(small & np.repeat(members > 1, members)), [], []
        for step in range(1, SMALL_TILE):
            at = at[at + step < len(key)]
            at = at[key[at + step] == key[at]]
            near = at[100 * n[at] >= PERCENT * n[at + step]]
            a.append(name[near])
            b.append(name[near + step])
        for start, count in zip(starts[members > SMALL_TILE], members[members > SMALL_TILE], strict=True):
            tile = np.arange(start, start + count)
            while len(tile) > 1:  # bands of sizes, each linked to its smallest member
                band = int(np.searchsorted(PERCENT * n[tile], 100 * n[tile[0]], "right"))
                a.append(np.repeat(name[tile[:1]], band - 1))
                b.append(name[tile[1:band]])
                tile = tile[band:]
        a, b = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (a, b))
        if len(a):
            yield result(pa.nulls(len(a), pa.int64()), a, b, pa.nulls(len(a), pa.int64()))
        if not small.all():
            yield result(key[~small], name[~small], pa.nulls(int((~small).sum()), pa.int64()), n[~small])

    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        held = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
        last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if last:
            yield from tiles(*[h[:last] for h in held])
            held = [h[last:] for h in held]
    yield from tiles(*held)


def _allowed_partners(n: np.ndarray, bitmaps: list[bytes]) -> Callable[[int, Callable], tuple[np.ndarray, np.ndarray]]:
    """A function that compares one row of a tile, sorted by size, with all later ones at once.

    It gives the places of those whose bitmaps allow a link, and how alike they look. Its second argument says
    which of some places to compare.
    """
    widths = np.array([len(b) for b in bitmaps])
    flags = {}
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        own = np.frombuffer(b"".join(bitmaps[i] for i in at), np.uint8).reshape(len(at), width)
        # Later rows are larger by a quarter at most, so their bitmaps have this width or twice it.
        flags[width] = at, own, own[:, : width // 2] ^ own[:, width // 2 :]
    last = np.searchsorted(PERCENT * n, 100 * n, "right")

    def partners(i: int, wanted: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, alike = [np.zeros(0, np.int64)], [np.zeros(0)]
        for wide in (widths[i], 2 * widths[i]):
            if wide in flags:
                at, own, folded = flags[wide]
                low, high = np.searchsorted(at, (i + 1, last[i]))
                near = low + np.flatnonzero(wanted(at[low:high]))
                if len(near):
                    differ = np.bitwise_count((own if wide == widths[i] else folded)[near] ^ np.frombuffer(bitmaps[i], np.uint8)).sum(1, dtype=np.int64)
                    both = n[i] + n[at[near]]
                    shared = (both - differ) // 2
                    close = 100 * shared >= PERCENT * (both - shared)
                    found.append(at[near[close]])
                    alike.append(shared[close] / both[close])
        return np.concatenate(found), np.concatenate(alike)

    return partners


def _by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, from rows sorted by their first column, the tile's key."""

    def tiles(table: pa.Table) -> Iterator[pa.Table]:
        key = table.column(0).to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])) if len(key) else []
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield table.slice(start, end - start)

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows:
            key = held.column(0).to_numpy()
            last = int(np.searchsorted(key, key[-1]))
            yield from tiles(held.slice(0, last))
            held = held.slice(last)
    if held is not None:
        yield from tiles(held)


def _with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of large tiles that have any other member to which their bitmaps allow a link.

    Rows come sorted by key, size and set. Members with a partner are only compared with those that have
    none yet, so a tile of near-copies takes few comparisons.
    """
    for tile in _by_tile(batches):
        partners = _allowed_partners(tile.column(1).to_numpy(), tile.column(3).to_pylist())
        alone = np.ones(tile.num_rows, bool)
        for i in range(tile.num_rows):
            found, _ = partners(i, (lambda at: np.ones(len(at), bool)) if alone[i] else (lambda at: alone[at]))
            if len(found):
                alone[i] = alone[found] = False
        if not alone.all():
            yield from tile.select([0, 1, 2]).filter(pa.array(~alone)).to_batches()


def _mixed_pairs(batches: Iterator[pa.RecordBatch], nearest: bool = False) -> Iterator[pa.RecordBatch]:
    """Pairs of a large tile that lie in different groups and whose bitmaps allow a link.

    Rows come sorted by key, size and set. With ``nearest``, each gives only the pair that looks most alike,
    so that a tile gives no more pairs than rows.
    """
    for tile in _by_tile(batches):
        n, name, group = (tile.column(i).to_numpy() for i in (1, 2, 3))
        partners = _allowed_partners(n, tile.column(4).to_pylist())
        a, b = [name[:0]], [name[:0]]
        for i in range(len(n)):
            found, alike = partners(i, lambda at, own=group[i]: group[at] != own)
            if nearest and len(found):
                found = found[[np.argmax(alike)]]
            a.append(np.full(len(found), name[i]))
            b.append(name[found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _set_name(shingles: np.ndarray) -> int:
    """A hash of a set as a whole."""
    return int(mix(shingles + np.uint64(7)).sum(dtype=np.uint64).view(np.int64))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose sets are similar, by exact intersection of sorted arrays."""
    for batch in batches:
        kept: list[bool] = []
        for start, end in slices(batch.column(2)):
            sides = [shingle_sets(batch.column(c).slice(start, end - start)) for c in (2, 3)]
            for a, b in zip(*sides, strict=True):
                both = np.sort(np.concatenate([a, b]))
                kept.append(_similar(int((both[1:] == both[:-1]).sum()), len(a), len(b)))
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(kept, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``set`` and ``text`` for every text with shingles, mostly once per set and task."""
    seen: set[int] = set()
    for batch in batches:
        for start, end in slices(batch.column(0)):
            texts = batch.column(0).slice(start, end - start)
            names = [_set_name(s) if len(s) else None for s in shingle_sets(texts)]
            fresh = []
            for name in names:
                fresh.append(name is not None and name not in seen)
                seen.add(name)
            keep = pa.array(fresh, pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()).filter(keep), texts.filter(keep)], names=["set", "text"])
            if len(seen) > 1_000_000:
                seen.clear()


def _one_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first of all rows with one value in the first column, which come together."""
    last = None
    for batch in batches:
        names = batch.column(0).to_pylist()
        yield batch.filter(pa.array([name != before for name, before in zip(names, [last, *names])], pa.bool_()))
        last = names[-1] if names else last


def _wide_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch.column(1)):
            maps = [bitmap(s, WIDER) for s in shingle_sets(batch.column(1).slice(start, end - start))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(maps, pa.binary())], names=["set", "bitmap"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by links of at least 80 percent similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.
    Words are cut at white space, A-Z lower-cased; a text of one to four words is one shingle. Null
    and empty texts have none and link with nothing. Repeated rows link with each other and are
    returned each; a null id is never a component's id unless no other is there. An empty table
    gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = materialize(
        texts.mapInArrow(
            _describe,
            T.StructType(
                [
                    T.StructField("doc_id", id_type),
                    T.StructField("n", T.LongType()),
                    T.StructField("set", T.LongType()),
                    T.StructField("bitmap", T.BinaryType()),
                    T.StructField("common", T.ArrayType(T.LongType())),
                ]
            ),
        ),
        "shingle_sets",
    )
    sets = described.where(F.col("n").isNotNull())
    classes = sets.where("n > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap")
    )
    # Slots of the commonest shingles: at most COMMON numbers, whatever the corpus.
    slot = F.shiftrightunsigned("shingle", 64 - _COMMON_BITS)
    common = (
        described.where(F.col("common").isNotNull())
        .select(F.explode("common").alias("shingle"))
        .groupBy(slot.alias("slot"))
        .count()
        .orderBy(F.desc("count"), "slot")
        .limit(COMMON)
        .toPandas()["slot"]
        .to_numpy(np.int64)
    )
    prefixes = texts.select("text").mapInArrow(_prefixes(spark.sparkContext.broadcast(common)), "key long, size long, set long")
    tiles = materialize(
        prefixes.repartition("key").sortWithinPartitions("key", "size", "set").mapInArrow(_tile_pairs, "key long, a long, b long, size long"),
        "shingle_tiles",
    )
    # Most members of large tiles only share a passage; they need neither a text nor a wider bitmap later.
    members = materialize(
        tiles.where(F.col("key").isNotNull())
        .select("key", F.col("size").alias("n"), F.col("a").alias("set"))
        .join(classes.select("set", "bitmap"), "set")
        .select("key", "n", "set", "bitmap")
        .repartition("key")
        .sortWithinPartitions("key", "n", "set")
        .mapInArrow(_with_partners, "key long, n long, set long"),
        "tile_members",
    )
    pairs = _allowed(tiles.where(F.col("key").isNull()).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")), classes)
    pairs = materialize(pairs, "shingle_pairs")
    # One text of each set that any comparison may need; texts take less room than their shingles.
    needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("set")).union(members.select("set")).distinct(), "compared_sets")
    compared = materialize_by(
        possible_matches(texts.select("text").mapInArrow(_named, "set long, text string"), "set", needed)
        .repartition("set")
        .sortWithinPartitions("set")
        .mapInArrow(_one_of_each, "set long, text string"),
        "compared_texts",
        "set",
    )

    def links(candidates: DataFrame, name: str) -> DataFrame:
        candidates = materialize(candidates, f"{name}_to_check")
        a, b = (
            possible_matches(compared, "set", candidates.select(c)).select(F.col("set").alias(c), F.col("text").alias(f"of_{c}")) for c in "ab"
        )
        return materialize(
            candidates.join(a, "a").join(b, "b").select("a", "b", "of_a", "of_b").mapInArrow(_links, "a long, b long"), name
        )

    # Each document first tries the partner with which it shares most.
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b")
    linked = links(best, "best_links")
    groups = connect(linked)
    in_a, in_b = (groups.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}")) for c in "ab")
    apart = (
        pairs.join(in_a, "a", "left")
        .join(in_b, "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
        .select("a", "b")
        .join(best, ["a", "b"], "left_anti")
    )

    def crossing(groups: DataFrame, nearest: bool) -> DataFrame:
        """Pairs of members of one large tile that are in different groups."""
        grouped = members.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("group", F.coalesce("component", "set"))
        mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
        grouped = grouped.join(mixed, "key")
        bitmaps = classes.select("set", "bitmap")
        if not nearest:  # every pair that bitmaps allow is compared, so they are worth more room here
            grouped = materialize(grouped, "crossing_members")
            bitmaps = possible_matches(compared, "set", grouped.select("set")).mapInArrow(_wide_bitmaps, "set long, bitmap binary")
        return (
            grouped.join(bitmaps, "set")
            .select("key", "n", "set", "group", "bitmap")
            .repartition("key")
            .sortWithinPartitions("key", "n", "set")
            .mapInArrow(partial(_mixed_pairs, nearest=nearest), "a long, b long")
            .distinct()
        )

    # Then all other pairs that are still apart, and the nearest ones of large tiles: these join most
    # of a tile's groups, so that few of its pairs are left to compare in the end.
    linked = linked.union(links(apart.union(crossing(groups, nearest=True)).distinct(), "other_links"))
    final = connect(linked.union(links(crossing(connect(linked), nearest=False), "crossing_links")))
    named = final.join(classes.select(F.col("set").alias("node"), "doc_id"), "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    named = final.join(smallest, "component").select(F.col("node").alias("set"), "linked_id")
    own = classes.select("set", F.col("doc_id").alias("class_id")).join(named, "set", "left")
    return sets.join(own.select("set", F.coalesce("linked_id", "class_id").alias("component_id")), "set", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _allowed(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose bitmaps leave room for enough common shingles."""

    def allow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch.column(i).to_pylist() for i in range(3, 7)], strict=True)
            kept = [_similar(overlap_bound(x, y, n, m), n, m) for x, y, n, m in rows]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(kept, pa.bool_())) for c in batch.columns[:3]], names=["a", "b", "shared"])

    a, b = (classes.select(F.col("set").alias(c), F.col("n").alias(f"n_{c}"), F.col("bitmap").alias(f"bits_{c}")) for c in "ab")
    return (
        pairs.join(a, "a").join(b, "b").select("a", "b", "shared", "bits_a", "bits_b", "n_a", "n_b").mapInArrow(allow, "a long, b long, shared long")
    )
