"""Each corpus operator against a plain version of what it computes, on rows made up for the test."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velocast.llm import jaccard_join, token_output
from velocast.llm.decontamination import find_benchmark_text
from velocast.llm.jaccard_join import near_duplicates
from velocast.llm.line_dedup import remove_repeated_lines
from velocast.llm.mixing import mix_sources
from velocast.llm.quality_classifier import score_quality
from velocast.llm.quality_rules import judge_quality
from velocast.llm.substring_dedup import remove_repeated_strings, shared_windows
from velocast.llm.token_counts import count_tokens, longest_prefix
from velocast.llm.toxicity import DISCOUNT, MARGIN, PRIOR, _corpus_counts, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, `group` string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghié", k=rng.randint(2, 8))) for _ in range(300)]
    said = lambda n: " ".join(rng.choices(words, k=n))
    base, shared = said(120), said(60)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), said(90), f"{said(40)} {shared} {said(40)}", f"{said(30)} {shared}", said(3), "", None, "  \n ", " x", "AB ab\tab\r\n"]
    texts += [f"line one of it\nand line two\n\nand line three {i % 2}\nthen four\nand five" for i in range(3)]
    texts += ["same words here " * 40, "a" * 450, "<|endoftext|> in a text", " ".join(w + "#%" for w in said(80).split()), said(6000)]
    return texts + [said(70) for _ in range(30)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with null languages, sources and lengths, and columns named like results."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(t or "") or None, 0.5, 7, "g") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(i, i % 4 == 0, int(i % 4 > 0)) for i in texts], "doc_id long, toxic boolean, quality int")


def _by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    return rows


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    for i, row in _by_id(count_tokens(docs).withColumn("fits", longest_prefix(20))).items():
        text = texts[i] or ""
        assert (row.n_tokens, row.n_bytes) == (count(text), len(text.encode()))
        assert count(text[: row.fits]) <= 20
        for end, n in list(zip(row.prefix_ends, row.prefix_tokens))[:50]:
            assert count(text[:end]) == n


def test_quality_counts_and_verdicts(docs, texts):
    for i, row in _by_id(judge_quality(docs)).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        triples = list(zip(words, words[1:], words[2:]))
        times, inside = Counter(triples), set()
        for at, triple in enumerate(triples):
            inside.update(range(at, at + 3) if times[triple] > 1 else ())
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
        assert row.kept == (not row.base_failed and row.n_symbols == 0)


def test_benchmark_windows(spark, docs, texts):
    items = [(1, " ".join(WORD.findall(texts[3])[5:30]).upper().replace("É", "é")), (2, texts[6]), (3, None), (4, "not, there"), (None, "!?")]
    found = _by_id(find_benchmark_text(docs, spark.createDataFrame(items, "item_id int, text string")))
    row = found[3]
    assert (row.n_hit, row["items"], len(row.spans)) == (25, ["1"], 1)
    data = texts[3].encode()
    assert data[row.spans[0].start : row.spans[0].end].decode().split() == texts[3].split()[5:30]
    assert found[6]["items"] == ["2"] and found[6].n_hit == 3
    assert all(r.n_hit == 0 for i, r in found.items() if i not in (3, 6))


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = _by_id(token_output.read_tokens(spark, token_output.write_tokens(docs))), 0
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[i].start, found[i].n_tokens, zlib.crc32(found[i].ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_gives_random_access():
    ids = np.random.default_rng(1).zipf(1.5, 50_000).astype(np.uint32) % 900
    symbols, rules = token_output.compress(ids, 1000, 1)
    lengths = token_output.rule_lengths(rules, 1000)
    assert len(symbols) < 0.8 * len(ids) and (token_output.expand(symbols, rules, 1000) == ids).all()
    for start, end in ((0, 1), (17, 400), (49_990, 50_000)):
        assert (token_output.expand_range(symbols, rules, lengths, 1000, start, end) == ids[start:end]).all()


def test_near_duplicate_groups(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = _by_id(near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_without_an_id_or_with_a_repeated_one_are_linked(spark):
    """Texts of made-up words; every copy differs from the first text in its last word."""
    said = " ".join(f"word{i}" for i in range(80))
    rows = [(None, f"{said} a"), (3, f"{said} b"), (4, "something else"), (4, f"{said} c"), (5, f"{said} d"), (6, "alone")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [(0, 77, 3), (3, 77, 3), (4, 1, 4), (4, 77, 3), (5, 77, 3), (6, 1, 6)]


def test_many_near_copies_and_texts_just_below_the_threshold(spark):
    """60 copies with a word changed each, and 20 texts that share too little with any of them."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(80):
        words = list(base)
        for at in rng.sample(range(200), 1 if i < 60 else 9):
            words[at] = f"x{i}at{at}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(196)} for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) > 1
    assert {i: r.component_id for i, r in _by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))).items()} == group


def test_texts_that_only_share_a_passage_are_not_moved(spark, monkeypatch):
    """20 texts of made-up words, alike in 60 of 100 words, and two near-copies of the last one."""
    moved, keep = [], jaccard_join.materialize_by
    monkeypatch.setattr(jaccard_join, "materialize_by", lambda df, *rest: moved.append(keep(df, *rest)) or moved[-1])
    shared = " ".join(f"shared{i}" for i in range(60))
    rows = [(i, f"{shared} {' '.join(f'own{i}at{k}' for k in range(40))}") for i in range(20)]
    rows += [(20 + i, f"{rows[19][1]} end{i}") for i in range(2)]
    # One text to a task, so that no task finds the passage to be common.
    found = _by_id(near_duplicates(spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")))
    assert {i: r.component_id for i, r in found.items()} == {i: min(i, 19) for i in range(22)}
    assert {r.text for r in moved[0].collect()} == {text for _, text in rows[19:]}


def test_repeated_strings_go(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    found = _by_id(remove_repeated_strings(docs))
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if times[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert bytes(found[i].kept) == bytes(np.frombuffer(b, np.uint8)[~gone]) and found[i].n_removed == gone.sum()


def test_column_wise_matches():
    rows = np.random.default_rng(2).integers(0, 2, (60, 30)).astype(np.uint8)
    found = shared_windows(rows, 6)
    for c in range(25):
        times = Counter(r[c : c + 6].tobytes() for r in rows)
        assert [times[r[c : c + 6].tobytes()] > 1 for r in rows] == found[:, c].tolist()


def test_mix_meets_targets(docs, texts):
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts) and {r.copies for r in rows} <= {0, 1, 2}
    total = sum(r.size for r in rows)
    by_source = {r.source: r for r in rows}
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * total)
    for source, row in by_source.items():
        taken = sum(r.taken for r in rows if r.source == source)
        assert row.target <= 2 * row.source_size and abs(taken - row.target) <= max(r.size for r in rows if r.source == source)
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mix_sources(docs.repartition(2)).collect()}


def test_later_runs_of_lines_go(docs, texts):
    found = _by_id(remove_repeated_lines(docs))
    assert found[12].text == texts[12] and found[14].text.strip() == ""  # 14 repeats 12 from end to end
    assert found[3].text == texts[3] and found[8].text == ""


def test_repeated_lines_go_between_new_neighbours(spark):
    passage = "a passage of one line that is long enough to be found anywhere"
    rows = ["only line", "only line", f"one\n{passage}\ntwo", f"three\n{passage}\nfour", "five\nsix\nseven", "eight\nfive\nsix\nnine"]
    found = _by_id(remove_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [found[i].text for i in range(6)] == [rows[0], "", rows[2], "three\nfour", rows[4], "eight\nnine"]


def test_runs_of_lines_go_whatever_surrounds_other_copies(spark):
    """Each line alone is too short to be found for sure; their pairs are found in any context."""
    rows = [f"{a}\n{b}" for a in "pqrstu" for b in "vwxyz"]
    rows += [f"start {i}\n{r}\nend {i}" for i, r in enumerate(rows)]
    found = _by_id(remove_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [found[30 + i].text for i in range(30)] == [f"start {i}\nend {i}" for i in range(30)]


def test_toxicity_separates_held_out_texts(spark):
    """Texts of invented words; those of every fourth one hold made-up insults."""
    rng, rows = random.Random(3), []
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    for i in range(800):
        said = rng.choices(words, k=60)
        if i % 4 == 0:
            said[rng.randrange(60)] = said[rng.randrange(60)] = rng.choice(["zorgig", "zorgung", "quimp"])
        rows.append((i, " ".join(said), int(i % 4 == 0)))
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3], "doc_id long, toxic int")
    found = _by_id(score_toxicity(docs, known))
    right = [(found[i].score >= 0.7) == bool(t) for i, _, t in rows if i % 3 == 0]
    assert np.mean(right) > 0.95 and found[900].score == found[901].score < 0.7


def test_toxicity_counts_every_word_by_itself(spark):
    """More invented words than a table of 2^18 counts could tell apart."""
    texts = pa.array([" ".join(f"{i:x}q{j:x}" for j in range(1000)) for i in range(300)])
    found = _corpus_counts(iter([pa.record_batch([texts], names=["text"])]), np.zeros(0, np.int64))
    words = pa.Table.from_batches(found).to_pandas()
    assert len(words) == 300_000 and words["is_word"].all() and (words["n"] == 1).all()


def _plain_log_ratios(texts, labels):
    """Both class models by dictionaries, for texts whose words are separated by single spaces."""
    pairs = {i: list(zip([None, *t.split()], t.split())) for i, t in texts.items()}
    seen = lambda ids: Counter(p for i in ids for p in set(pairs[i]))
    by_word = lambda counts: sum((Counter({p[1]: n}) for p, n in counts.items()), Counter())
    corpus, classes = seen(texts), [seen(i for i, x in labels.items() if x == c) for c in (0, 1)]
    corpus_words, class_words = by_word(corpus), [by_word(c) for c in classes]

    def log_p(c, pair):
        size, shared = sum(classes[c].values()), sum(corpus_words.values())
        lift = max(class_words[c][pair[1]] - DISCOUNT, 0) / size / (corpus_words[pair[1]] / shared) + PRIOR
        return np.log(max(classes[c][pair] - DISCOUNT, 0) / size / (corpus[pair] / shared) + lift)

    def ratio(pair):
        r = log_p(1, pair) - log_p(0, pair)
        return np.sign(r) * max(abs(r) - MARGIN, 0)

    return {i: np.mean([ratio(p) for p in said]) if said else 0.0 for i, said in pairs.items()}


def test_toxicity_equals_plain_word_pair_models(spark):
    """Made-up texts of a few letters; "b a" is said in toxic ones only, though both letters are everyday words."""
    rng, texts = random.Random(8), {900: ""}
    for i in range(240):
        said = " ".join(rng.choices("acdefghijk", k=12)) + " " + " ".join(rng.choices("bcdefghijk", k=12))
        texts[i] = f"{said} b a c b a" if i % 8 == 0 else f"{said} b c a"
    labels = {i: int(i % 8 == 0) for i in range(160)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = _by_id(score_toxicity(docs, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")))
    for i, ratio in _plain_log_ratios(texts, labels).items():
        assert found[i].log_ratio == pytest.approx(ratio, abs=1e-5)
    assert all((found[i].score >= 0.7) == (i % 8 == 0) for i in range(160, 240))


def test_toxicity_learns_from_all_labels_of_the_larger_class(spark):
    """An insult that some ordinary texts hold too counts less with each of them; all words are invented."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(100)]
    rows = [(i, " ".join([*rng.choices(words, k=40), *["quimp"] * (5 if i < 10 else i % 6 == 0)]), int(i < 10)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    known = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    as_many = known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(10).union(known.where("toxic = 1"))
    every, few = (_by_id(score_toxicity(docs, k)) for k in (known, as_many))
    assert any(abs(every[i].log_ratio - few[i].log_ratio) > 1e-6 for i in every)


def test_quality_scores_follow_labels(docs, texts, labels):
    found = _by_id(score_quality(docs, labels))
    assert set(found) == set(texts) and all(0 <= r.score <= 1 for r in found.values())


def test_quality_limits_follow_their_group(spark):
    """Texts of invented words: language x has longer ones, and its source b still longer ones."""
    rng, rows = random.Random(6), []
    for lang, source, size, n in [("x", "a", 7, 300), ("x", "b", 9, 100), ("x", "b2", 9, 5), ("y", "a", 4, 300)]:
        for _ in range(n):
            words = ["".join(rng.choices("abcdefgh", k=size + rng.randint(-1, 1))) for _ in range(80)]
            rows.append((len(rows), " ".join(words), lang, source))
    rows.append((9000, " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(80)), "y", "a"))
    judged = _by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    limits = {(lang, source): judged[i].mean_word_chars_limit for i, _, lang, source in rows}
    # A source of five documents stays near the limit of its language, which is wide as its sources differ.
    assert limits["y", "a"] < limits["x", "a"] < limits["x", "b"] < limits["x", "b2"]
    # Words as long as those of language x are too long for language y.
    assert not judged[9000].kept and all(judged[i].kept for i in range(300))


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    assert count_tokens(none).count() == judge_quality(none).count() == remove_repeated_lines(none).count() == 0
    assert near_duplicates(none).count() == remove_repeated_strings(none).count() == mix_sources(none).count() == 0
    assert find_benchmark_text(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert token_output.read_tokens(spark, token_output.write_tokens(none)).count() == 0
    assert score_toxicity(none, labels).count() == score_quality(none, labels).count() == 0
