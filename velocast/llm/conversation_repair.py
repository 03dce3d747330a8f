"""Finds faults in conversations and the cheapest edits that make speakers take turns again.

A repaired conversation is empty or has an optional system message followed by pairs of a user and an
assistant message. Which edits are cheapest depends on a conversation only through the sequence of its
rows' roles and faults, and such sequences repeat. So each sequence is written as a Re-Pair grammar,
in which frequent pairs of symbols become rules, down to one symbol per sequence. For every symbol a
matrix holds the cost of getting from each state of the turn order to each other one, and a rule's
matrix is the min-plus product of those of its two sides. All conversations share the rules.

Next to each cost, a matrix keeps through which state it leads (from which the edits are read later, as
a rope) and how its edits rank among those from the same state. Edits for the same rows that lead to different
states differ before either ends, so these ranks decide all ties without spelling any edits out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.storage import materialize
from velocast.operators.alignment import with_dense_position

ROLES = "sua"  # initials; any other role is number 3
OK, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; keeping is free
#: Rows whose symbols are gathered in one task before those of a conversation are.
BLOCK = 4096
_SPACE = r"\x20\x09-\x0D"

# States of the turn order: nothing said, after the system message, after a user's, after an assistant's.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_STATES = 4
_END = 16  # the symbol after the last row
_NEVER = 1 << 40


def _audit(moves: str) -> str:
    """The edits' initials; a move is an inserted role (u, a), a new role (U, A), K or D."""
    return moves.translate(str.maketrans("uaUA", "IIRR"))


def _inserts(state: int) -> Iterator[tuple[int, str]]:
    """States that inserted messages lead to, each with the fewest of them."""
    moves = ""
    for _ in range(_STATES):
        yield state, moves
        role = "a" if state == 2 else "u"
        state, moves = _NEXT[state, role], moves + role


def _row_moves(symbol: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest moves for one row from state to state, as cost and moves."""
    role, fault = divmod(symbol, 4)
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(_STATES):
        for state, before in _inserts(start):
            options = [(state, DELETE, "D")]
            if fault in (OK, TRUNCATED):
                extra = UNFINISHED if fault == TRUNCATED else 0
                options += [(_NEXT.get((state, r)), REROLE + extra, r.upper()) for r in "ua"]
                options += [(_NEXT.get((state, ROLES[role : role + 1])), extra, "K")]
            for end, cost, move in options:
                if end is not None:
                    new = (INSERT * len(before) + cost, before + move)
                    found[start, end] = min(new, found.get((start, end), new), key=lambda m: (m[0], _audit(m[1])))
    return found


def _base_matrices() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost, rank and moves of every symbol that isn't a rule."""
    shape = (_END + 1, _STATES, _STATES)
    cost, rank, moves = np.full(shape, _NEVER), np.zeros(shape, np.int64), np.full(shape, "", object)
    for symbol in range(_END):
        for (i, j), (price, text) in _row_moves(symbol).items():
            cost[symbol, i, j], moves[symbol, i, j] = price, text
        for i in range(_STATES):
            order = sorted(range(_STATES), key=lambda j: _audit(moves[symbol, i, j]))
            rank[symbol, i, order] = range(_STATES)
    for i in range(_STATES):
        last = min((text for state, text in _inserts(i) if state in (0, 3)), key=len)
        cost[_END, i, 0], moves[_END, i, 0] = INSERT * len(last), last
    return cost, rank, moves


def _pair_up(symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose pair becomes a rule in this turn, and the code of every pair.

    A pair goes before its neighbours if it is more frequent; in a run of one pair every other one goes.
    """
    pairs = (symbols[:-1] << 32) | symbols[1:]
    inside = np.flatnonzero(~last[:-1])
    found, which, times = np.unique(pairs[inside], return_inverse=True, return_counts=True)
    weight = np.zeros(len(pairs) + 2, np.int64)
    weight[inside + 1] = times[which] * len(found) + which + 1
    before, own, after = weight[:-2], weight[1:-1], weight[2:]
    at = np.arange(len(pairs))
    run = np.maximum.accumulate(np.where(own != before, at, 0))
    return np.flatnonzero((own > 0) & (own >= before) & (own >= after) & ((at - run) % 2 == 0)), pairs


def solve(symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and moves of each sequence; ``last`` marks the end symbol of each.

    The moves of a row are separated by commas from those of the next; the end's stand last.
    """
    cost, rank, moves = _base_matrices()
    via = np.zeros(cost.shape, np.int64)
    rules = np.zeros((_END + 1, 2), np.int64)
    symbols = symbols.astype(np.int64)
    while not last.all():
        at, pairs = _pair_up(symbols, last)
        new, which = np.unique(pairs[at], return_inverse=True)
        left, right = new >> 32, new & 0xFFFFFFFF
        # From i over k to j: the least cost, then the least edits, which those up to k decide.
        total = cost[left][:, :, :, None] + cost[right][:, None, :, :]
        through = np.argmin(total * _STATES + rank[left][:, :, :, None], axis=2)
        best = np.minimum(np.take_along_axis(total, through[:, :, None, :], 2)[:, :, 0], _NEVER)
        row, i, j = np.indices(through.shape)
        order = rank[left][row, i, through] * _STATES + rank[right][row, through, j]
        symbols[at] = len(rules) + which
        rules = np.concatenate([rules, np.stack([left, right], 1)])
        cost, via = np.concatenate([cost, best]), np.concatenate([via, through])
        rank = np.concatenate([rank, np.argsort(np.argsort(order, axis=2, kind="stable"), axis=2)])
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        last[at] = last[at + 1]
        symbols, last = symbols[keep], last[keep]

    # Sequences that are alike end as the same symbol; its rope is followed once.
    tops, which = np.unique(symbols, return_inverse=True)
    node, start, end = tops, np.zeros(len(tops), np.int64), np.zeros(len(tops), np.int64)
    owner = np.arange(len(tops))
    while (rule := node > _END).any():
        wide = np.repeat(np.arange(len(node)), 1 + rule)
        second = np.concatenate([[False], wide[1:] == wide[:-1]])
        parent, a, b, split = node[wide], start[wide], end[wide], rule[wide]
        middle = via[parent, a, b]
        node = np.where(split, rules[parent, second.astype(np.int64)], parent)
        start, end = np.where(split & second, middle, a), np.where(split & ~second, middle, b)
        owner = owner[wide]
    texts, bounds = moves[node, start, end], np.searchsorted(owner, np.arange(len(tops) + 1))
    spelled = [",".join(texts[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return cost[symbols, 0, 0], [spelled[w] for w in which]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column(1).cast(pa.large_string())
        if not len(codes):
            continue
        bounds = np.frombuffer(codes.buffers()[1], np.int64)[codes.offset : codes.offset + len(codes) + 1]
        rows = np.frombuffer(codes.buffers()[2], np.uint8, bounds[-1] - bounds[0], bounds[0]).astype(np.int64) - ord("A")
        bounds = bounds - bounds[0]
        symbols = np.insert(rows, bounds[1:], _END)
        price, moves = solve(symbols, symbols == _END)
        role, fault = np.divmod(rows, 4)
        legal = np.isin(role[:-1] * 4 + role[1:], [ROLES.index(a) * 4 + ROLES.index(b) for a, b in ("su", "ua", "au")])
        broken = np.append(~legal, False)
        broken[bounds[1:] - 1] = False  # the next row is another conversation's
        counts = [np.add.reduceat(x.astype(np.int64), bounds[:-1]) for x in (fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, broken)]
        done = [m.rsplit(",", 1) for m in moves]  # what the end adds belongs to the last row
        steps = [(m + tail).split(",") for m, tail in done]
        audit = [_audit("".join(s)) for s in steps]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, counts), pa.array(price), pa.array(audit, pa.string()), pa.array(steps, pa.list_(pa.string()))],
            names=["start", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "moves"],
        )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, joined by line breaks; rows arrive in order."""
    current, state, empty = None, None, True
    for batch in batches:
        starts, hashes = [], []
        for start, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if start != current:
                if current is not None:
                    starts.append(current)
                    hashes.append(state.hexdigest())
                current, state, empty = start, hashlib.sha256(), True
            if text.is_valid:
                state.update(b"" if empty else b"\n")
                state.update(text.as_buffer())
                empty = False
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(hashes, pa.string())], names=["start", "sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], names=["start", "sha256"])


def _mark_first(rows: DataFrame, keys: list, name: str) -> DataFrame:
    """Adds whether a row is the first one of its conversation with its values of ``keys``."""
    first = rows.groupBy("conv_id", *keys).agg(F.min("place").alias("_place")).select("_place", F.lit(True).alias("_first"))
    marked = rows.join(first, F.col("place") == F.col("_place"), "left")
    return marked.withColumn(name, F.coalesce("_first", F.lit(False))).drop("_place", "_first")


def _symbol(first: Column) -> Column:
    """A letter for the row's role and its first fault."""
    role = F.position(F.substring("role", 1, 1), F.lit(ROLES)) - 1
    role = F.when((role < 0) | (F.col("role") == ""), len(ROLES)).otherwise(role)
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK)
        .when(~first, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), TRUNCATED)
        .otherwise(OK)
    )
    return F.char(F.lit(ord("A")) + role * 4 + fault)


def _lines(moves: Column) -> Column:
    """What a row becomes: the messages inserted around it and itself, unless it was deleted."""
    said = (
        lambda m: F.when(m == "K", F.concat("role", F.lit(":"), "text"))
        .when(m == "U", F.concat(F.lit("user:"), "text"))
        .when(m == "A", F.concat(F.lit("assistant:"), "text"))
        .when(m == "u", F.lit("user:"))
        .when(m == "a", F.lit("assistant:"))
    )
    lines = F.filter(F.transform(F.split(moves, ""), said), lambda line: line.isNotNull())
    return F.when(F.size(lines) > 0, F.array_join(lines, "\n"))


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Counts the faults of each conversation and repairs its structure at the least cost.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation is taken by turn, nulls
    first, then by role and text. A row's first fault counts: ``blank``, ``duplicate`` (of an earlier row)
    or ``truncated`` (no end mark). ``gaps`` counts missing turns and ``illegal`` neighbours whose roles
    may not follow each other. Edits: keep (free), give another role (1), delete (2; blank rows and
    duplicates always go), insert an empty message (5); a truncated row that stays costs 5 more.
    ``cost`` is their least sum, ``audit`` the initials of the edits that reach it, the first ones in
    ASCII order, and ``repaired_sha256`` the digest of the repaired lines ``role:text``.

    Null roles and texts count as one space, null ids as one conversation. Conversations that only the
    table ``conversations`` (``conv_id``) has come out empty. Texts may be very long; further columns are
    ignored. A conversation's edits are one value, a letter per row; its texts are never gathered, but
    they pass one task in order, as their digest needs.
    """
    space = F.lit(" ")
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    placed = materialize(with_dense_position(rows, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"], "place"), "conversation_rows")
    same = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    coded = _mark_first(placed.select("conv_id", "turn", "place", "role", "text", same.alias("same")), ["same"], "new_text")
    coded = coded.select("conv_id", "turn", "place", _symbol(F.col("new_text")).alias("symbol"))
    coded = _mark_first(coded, ["turn"], "new_turn")
    blocks = coded.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.min("place").alias("start"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda s: s["symbol"]), "").alias("symbols"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.count_if(F.col("new_turn") & F.col("turn").isNotNull()).alias("turns"),
    )
    whole = blocks.groupBy("conv_id").agg(
        F.min("start").alias("start"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "symbols"))), lambda s: s["symbols"]), "").alias("symbols"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
    )
    whole = materialize(whole, "conversation_symbols")
    repaired = materialize(
        whole.select("start", "symbols").mapInArrow(
            _repair,
            "start long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, moves array<string>",
        ),
        "conversation_repairs",
    )
    steps = repaired.select("start", F.posexplode("moves").alias("nth", "moves")).withColumn("_place", F.col("start") + F.col("nth"))
    lines = placed.join(steps, F.col("place") == F.col("_place")).select("start", "place", _lines(F.col("moves")).alias("lines"))
    hashed = lines.repartition("start").sortWithinPartitions("start", "place").select("start", "lines").mapInArrow(_hash_lines, "start long, sha256 string")
    found = whole.drop("symbols").join(repaired.drop("moves"), "start").join(hashed, "start")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").alias("_id")).distinct()
        found = every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").withColumn("conv_id", F.col("_id"))
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
