"""The manifest against hash trees built in memory, and what it says about changed rows."""

import hashlib
import random

from pyspark.sql import functions as F

from velocast.llm.merkle import COLUMNS, build_manifest, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, root int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes):
    """The top, and for each node its siblings up to there, as lists before and after it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = nodes[p // 8 * 8 :][:8]
            paths[i].append((run[: p % 8], run[p % 8 + 1 :]))
        nodes = [_hash(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
        at = [p // 8 for p in at]
    return nodes[0], paths


def _expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        mine = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[lang] = mine, *_tree([_leaf(r) for r in mine])
    root, tops = _tree([trees[lang][1] for lang in langs])
    out = {}
    for lang, top in zip(langs, tops, strict=True):
        mine, subroot, paths = trees[lang]
        for row, path in zip(mine, paths, strict=True):
            out.setdefault((row[0], _leaf(row)), (subroot, root, _hash(*[h for a, b in path + top for h in a + b])))
    return out


def _rows():
    """Documents of one large and many small languages, with nulls, repeated ids and equal rows."""
    rng = random.Random(2)
    rows = [(i, rng.choice(["web", None]), "en" if i % 3 else f"l{i % 40}", i, f"Text {i} é") for i in range(700)]
    rows += [(5, "web", None, None, None), (None, None, None, 0, ""), (None, "x", "en", 1, "A" * 100_000)]
    return rows + [(5, "other", "en", 2, "again"), rows[1], rows[1]]


def test_manifest_equals_trees_in_memory(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(4)
    expected = _expected(rows)
    found = verify(docs, build_manifest(docs)).collect()
    assert len(found) == len(rows) and all(r.verified and r.folded_root == r.root for r in found)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in found} == expected


def test_changed_rows_are_told_from_others(spark):
    docs = spark.createDataFrame([(*r, "", 1) for r in _rows()], SCHEMA)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 2, F.lower("text")).otherwise(F.col("text")))
    new = spark.createDataFrame([(10_000, None, None, None, "new", "", 1)], SCHEMA)
    found = verify(changed.union(new), build_manifest(docs)).collect()
    assert {r.doc_id for r in found if not r.verified} == {*range(2, 700, 5), 10_000}
    assert next(r for r in found if r.doc_id == 10_000).leaf is None


def test_small_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert verify(none, build_manifest(none)).count() == 0
    one = spark.createDataFrame([(1, "s", "en", 3, "abc", "", 1)], SCHEMA)
    row = verify(one, build_manifest(one, COLUMNS)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == _leaf((1, "s", "en", 3, "abc")) and row.proof_sha256 == _hash()
