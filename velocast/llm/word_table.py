"""Byte-level BPE by a table of distinct words, and back through a table of pieces.

No token reaches past a word of the tokenizer's own pattern, so a corpus needs each distinct word
encoded only once. Texts are cut into blocks, each with a table of its distinct words, which is dealt
into parts by a hash. Equal words of all blocks meet in a part, are encoded once and go back, and every
position then takes the ids of its word's number. Only distinct words are shuffled, never texts or single positions. Decoding
takes the bytes of each id from the vocabulary in the same way.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.storage import materialize_by
from velocast.llm.tokenizing import WordMemory, load_tokenizer, tokenizer_json

#: White space as the tokenizer sees it; Java's own class has ASCII only.
_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: The split pattern that all byte-level BPE files of this kind use.
_WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Words in a block, unless one text alone has more.
BLOCK_WORDS = 1 << 22
#: Parts of the word table for each partition of a shuffle, so that partitions get about as many.
PARTS = 4
#: Words, or else ids, that are put together at a time.
SLICE = 1 << 19


def _take_runs(table: pa.Array, numbers: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The entries of ``table`` at ``numbers``, joined to one value for each run of ``counts`` of them."""
    taken = table.cast(pa.large_binary()).take(pa.array(numbers))
    ends = np.concatenate([[0], np.cumsum(counts)])
    offsets = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1)[ends] if len(taken) else np.zeros(len(ends), np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.copy()), taken.buffers()[2]])


def _binary(values: pa.Array) -> pa.Array:
    return values.cast(pa.binary())


def _slices(counts: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of rows with ``size`` items at most, or one row, and the range of their items."""
    ends, at = np.concatenate([[0], np.cumsum(counts)]), 0
    while at < len(counts):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield at, end, int(ends[at]), int(ends[end])
        at = end


def _pack(values: pa.Array) -> bytes:
    """A column as compressed bytes."""
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([values], names=["values"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: pa.Buffer) -> pa.Array:
    return pa.ipc.open_stream(data).read_next_batch().column(0)


def _needs_library(text: Column, specials: list[str]) -> Column:
    """Texts with special tokens, or with characters that are newer than Java's tables."""
    found = text.rlike(r"\p{Cn}")
    for special in specials:
        found = found | text.contains(special)
    return found


def _library_words(tokenizer, specials: list[str], text: str) -> list[str]:
    """The words of any text; each special token in it is a word."""
    parts = [text]
    for special in specials:
        parts = [
            piece
            for part in parts
            for piece in ([part] if part in specials else [x for p in part.split(special) for x in (p, special)][:-1])
        ]
    words = []
    for part in parts:
        found = [(0, len(part))] if part in specials else [at for _, at in tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        words += [part[a:b] for a, b in found]
    return words


def split_words(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of texts as numbered words.

    Returns ``block``, ``doc_ids`` and ``n_words`` (one entry per text), ``words`` (the block's
    distinct words, packed by part) and ``places`` (for each word of each text its number in ``words``,
    as 4-byte numbers whose first bytes come first, then all second bytes, and so on).
    """
    parts = PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = tokenizer_json(tokenizer_file, "byte_bpe_50k.json")
    specials = [t["content"] for t in json.loads(content)["added_tokens"]]
    shared = docs.sparkSession.sparkContext.broadcast(content)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rare = _needs_library(text, specials)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.when(~rare, F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0))).alias("words"),
        F.when(rare, text).alias("text"),
    )
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(rows.schema["doc_id"].dataType)),
            T.StructField("n_words", T.ArrayType(T.IntegerType())),
            T.StructField("words", T.ArrayType(T.BinaryType())),
            T.StructField("places", T.BinaryType()),
        ]
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            words = batch.column(1)
            if words.null_count:
                tokenizer = load_tokenizer(shared.value)
                found = [None if t is None else _library_words(tokenizer, specials, t) for t in batch.column(2).to_pylist()]
                words = pc.coalesce(words, pa.array(found, words.type))
            counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
            for at, end, *_ in _slices(counts, BLOCK_WORDS):
                coded = words.slice(at, end - at).flatten().dictionary_encode()
                part = np.array([zlib.crc32(w) % parts for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                words_by_part = coded.dictionary.take(pa.array(order))
                number_of = np.empty(len(order), "<u4")
                number_of[order] = np.arange(len(order))
                places = number_of[coded.indices.to_numpy()].view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block], pa.int64()),
                        _one_list(batch.column(0).slice(at, end - at)),
                        _one_list(pa.array(counts[at:end], pa.int32())),
                        _one_list(pa.array([_pack(words_by_part[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())),
                        pa.array([places], pa.binary()),
                    ],
                    names=schema.names,
                )
                block += 1

    return rows.mapInArrow(number, schema)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def encode_words(listed: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``block``, ``part`` and ``ids`` of the words in every part of every block, packed in their order.

    Parts with one number meet in one task, which encodes each of their distinct words once, however many
    blocks have it; only if a task's words outgrow its memory, it starts that afresh.
    """
    content = listed.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_file, "byte_bpe_50k.json"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memory = load_tokenizer(content.value), WordMemory()
        library = lambda new: [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        for batch in batches:
            packed = []
            for part in batch.column(2):
                words = _unpack(part.as_buffer()).to_pylist()
                memory.learn(set(words), library)
                packed.append(_pack(pa.array([memory[w] for w in words], pa.binary())))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], names=["block", "part", "ids"])

    return listed.select("block", "part", "words").repartition("part").mapInArrow(encode, "block long, part int, ids binary")


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text as the tokenizers library gives them, without begin or end tokens.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` (4-byte little-endian numbers). ``tokenizer_file``
    is a byte-level BPE file of the tokenizers library, by default byte_bpe_50k.json in the folder
    TOKENIZER_DIR; special tokens inside a text become their own ids, as the file says.

    A null text counts as empty and has no ids; repeated rows and null ids are encoded each; an
    empty table gives no rows; further columns of ``docs`` are ignored.
    """
    blocks = materialize_by(split_words(docs, tokenizer_file, id_col, text_col), "word_blocks", "block")
    listed = blocks.select("block", F.posexplode("words").alias("part", "words"))
    found = encode_words(listed, tokenizer_file).groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("found"))
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, n_words, places, words = (batch.column(c).slice(row, 1) for c in range(4))
                table = pa.concat_arrays([_unpack(part.as_buffer()) for part in words.flatten().field(1)])
                numbers = np.frombuffer(places[0].as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
                doc_ids, counts = doc_ids.flatten(), n_words.flatten().to_numpy()
                for at, end, first, last in _slices(counts, SLICE):
                    ids = _take_runs(table, numbers[first:last], counts[at:end])
                    sizes = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
                    yield pa.RecordBatch.from_arrays([doc_ids.slice(at, end - at), sizes, _binary(ids)], names=schema.names)

    numbered = blocks.select("block", "doc_ids", "n_words", "places").join(found, "block")
    return numbered.select("doc_ids", "n_words", "places", "found").mapInArrow(assemble, schema)


def piece_table(content: str) -> pa.Array:
    """The bytes of every id of a byte-level BPE file; ids that it doesn't use have none.

    The file spells bytes as characters: printable ones of Latin-1 as themselves, the others, in
    ascending order, as the characters from 256 on.
    """
    file = json.loads(content)
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}
    vocabulary = file["model"]["vocab"] | {t["content"]: t["id"] for t in file["added_tokens"]}
    pieces = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
    return pa.array(pieces, pa.binary())


def _as_text(data: pa.Array) -> pa.Array:
    """Bytes as text, with U+FFFD for what isn't UTF-8."""
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([None if b is None else b.decode("utf-8", "replace") for b in data.to_pylist()], pa.string())


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None, ids_col: str = "ids") -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the text that ``ids_col`` stands for.

    Every id is joined to its piece in the vocabulary, a table of fixed size that each task holds.
    Special tokens are written out. Ids cut within a character give U+FFFD there; ids
    beyond the vocabulary and null ``ids_col`` give no text.
    """
    content = encoded.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_file, "byte_bpe_50k.json"))
    columns = encoded.columns
    at = columns.index(ids_col)
    schema = T.StructType([*encoded.drop("decoded").schema.fields, T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(content.value)
        pieces = pa.concat_arrays([pieces, pa.array([b""], pa.binary())])
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False) // 4
            for first, last, *_ in _slices(sizes, SLICE):
                part = batch.slice(first, last - first)
                ids = np.frombuffer(b"".join(x.as_buffer() for x in part.column(at) if x.is_valid), "<u4")
                text = _as_text(_take_runs(pieces, np.minimum(ids, len(pieces) - 1), sizes[first:last]))
                kept = [c for c, name in zip(part.columns, columns, strict=True) if name != "decoded"]
                yield pa.RecordBatch.from_arrays([*kept, text], names=schema.names)

    return encoded.mapInArrow(decode, schema)
