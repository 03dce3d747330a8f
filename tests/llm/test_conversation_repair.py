"""Conversation repair against a search over all edits. All messages are made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from velocast.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SOLID = re.compile(r"[^\x20\x09-\x0D]")
WHOLE = re.compile(r"(s?(ua)+)?\Z")
BEGUN = re.compile(r"s?(ua)*u?\Z")


def _cheapest(rows, faults):
    """Least cost, then least audit, by trying edits in that order; and the lines that are left."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and WHOLE.match(roles):
            return cost, audit, lines
        state = (at, roles if len(roles) < 2 else roles[-1])
        if state in seen:
            continue
        seen.add(state)

        def add(price, edit, to, said, line=None, cost=cost, audit=audit, roles=roles, lines=lines):
            if BEGUN.match(roles + said):
                heapq.heappush(heap, (cost + price, audit + edit, to, roles + said, lines + ((line,) if line else ())))

        for role in ("user", "assistant"):
            add(5, "I", at, role[0], f"{role}:")
        if at < len(rows):
            _, role, text = rows[at]
            add(2, "D", at + 1, "")
            if faults[at] in ("ok", "truncated"):
                extra = 5 if faults[at] == "truncated" else 0
                add(extra, "K", at + 1, role[:1] or "?", f"{role}:{text}")
                for new in ("user", "assistant"):
                    add(1 + extra, "R", at + 1, new[0], f"{new}:{text}")


def _expected(rows):
    space = lambda v: " " if v is None else v
    rows = sorted(((t, space(r), space(x)) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        solid = SOLID.findall(text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "ok" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit, lines = _cheapest(rows, faults)
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(4)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "end. \n", " \t", "", None, "é. b", " "] + [f"Said {i}." for i in range(20)]
    talks = {i: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 12))] for i in range(300)}
    talks[300] = [(k, roles[k % 2], f"Message {k}.") for k in range(40)]
    talks[None] = [(1, "user", "Hi."), (1, "user", "Hi.")]
    rows = [(i, *r, "clash") for i, talk in talks.items() for r in talk]
    ids = spark.createDataFrame([(i,) for i in [*talks, 400, 400]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()}
    talks[400] = []
    assert found == {i: _expected(talk) for i, talk in talks.items()}


def test_one_conversation_over_many_blocks(spark):
    """9,000 rows of one conversation, every hundredth by the wrong speaker, and every thousandth missing."""
    rows = [(1, k, "user" if k % 2 == 0 or k % 100 == 1 else "assistant", f"Message {k}.") for k in range(9000) if k % 1000 != 500]
    row = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    wrong = sum(k % 100 == 1 for _, k, *_ in rows)
    assert (row.gaps, row.blank, row.duplicate, row.truncated) == (9, 0, 0, 0)
    assert len(row.audit.replace("I", "")) == len(rows)
    price = row.audit.count("R") + 2 * row.audit.count("D") + 5 * row.audit.count("I")
    assert row.cost == price <= wrong + 9 * 5


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).count() == 0
    ids = defaultdict(int, {r.conv_id: r.cost for r in repair_conversations(none, spark.createDataFrame([(7,)], "conv_id long")).collect()})
    assert ids == {7: 0}
