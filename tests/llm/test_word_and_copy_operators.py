"""Spelling variants, filter audit and exact copies against brute force.  All texts are made up for the tests."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from wordmill.llm import exact_copies, filter_audit, fuse_filter, jobs, spelling, text_scan

SPACES = r"[\x20\x09-\x0D]+"


def mixed_texts(rng, n):
    texts = ["".join(rng.choice("ab #éX\t\n😀") for _ in range(rng.randrange(200))) for _ in range(n)]
    return [None, "", " ", "a", "\n\n", "Aa aA Aa  ", "é€😀 é€😀 é", *texts]


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)), len(words), len(set(words))]


@pytest.mark.parametrize("block", [7, 64, 1 << 19])
def test_text_scan_equals_counts_by_hand(monkeypatch, block):
    monkeypatch.setattr(text_scan, "BLOCK_BYTES", block)
    rng = random.Random(3)
    long_words = ["q" * 70, "q" * 69 + "r", "ab", "abc" * 30]
    texts = [*mixed_texts(rng, 200), " ".join(rng.choices(long_words, k=50))]
    found = text_scan.scan(pa.array(texts), b"#$%&*|")
    rows = zip(*(found[name].tolist() for name in ("points", "capitals", "signs", "words", "distinct")), strict=True)
    assert [list(row) for row in rows] == [counts_by_hand(t or "") for t in texts]


def test_text_scan_of_a_very_long_text():
    text = "x" * 3_000_000 + " y" * 1_000_000
    found = text_scan.scan(pa.array([text, "end"]), b"#")
    assert found["words"].tolist() == [1_000_001, 1] and found["distinct"].tolist() == [2, 1]


def test_filter_audit_equals_brute_force(spark):
    rng = random.Random(4)
    texts = [t and t * rng.choice([1, 8, 40]) for t in mixed_texts(rng, 60)]
    texts += rng.choices(texts, k=30)
    rows = [(i, t, rng.choice(["xx", "yy", None]), "other") for i, t in enumerate(texts)]
    marks = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)}
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string")
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit(df, "doc_id", "text", "lang", labels, "quality", "toxic").collect()}

    first, judged = {}, []
    for i, text, part, _ in rows:
        points, capitals, signs, words, distinct = counts_by_hand(text or "")
        repeated = first.setdefault(text or "", i) < i
        fails = [words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * points, signs > 0, repeated]
        judged.append((part or "", {name for name, hit in zip("ABCDE", fails, strict=True) if hit}, marks.get(i, (0, 0))))
    expected = {}
    for part in {row[0] for row in judged}:
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = [row for row in judged if row[0] == part], []
            for step, name in enumerate(order, 1):
                out = [row for row in left if name in row[1]]
                only = sum(row[0] == part and row[1] == {name} for row in judged)
                lost = [sum(row[2][k] == 1 for row in out) for k in (0, 1)]
                again = sum(name in row[1] for row in gone)
                left, gone = [row for row in left if name not in row[1]], gone + out
                expected[part, "".join(order), step] = [len(left), len(out), again, only, *lost]
                removed_in_all[name] += len(out)
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(removed_in_all[order[step - 1]])
    assert got == expected
    assert filter_audit.audit(df.limit(0), "doc_id", "text", "lang", labels, "quality", "toxic").isEmpty()


@pytest.mark.parametrize("size", [0, 1, 2, 7, 100, 30_000])
def test_fuse_filter_has_all_members_and_few_others(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 1 << 63, size).astype(np.uint64)
    fuse = fuse_filter.build(np.append(keys, keys))
    assert fuse_filter.contains(fuse, keys).all()
    assert fuse_filter.contains(fuse, rng.integers(0, 1 << 63, 100_000).astype(np.uint64)).mean() < 0.01


def test_exact_copies_over_loads_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "\t", "a b", "a  b", "a\nb ", "A b", "é" * 3000, *mixed_texts(rng, 40)]
    texts += rng.choices(texts, k=100) + ["copied again and again"] * 200
    rng.shuffle(texts)
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, digest int"
    loads = [spark.createDataFrame(part, schema) for part in (rows[:100], rows[100:180], rows[180:180], rows[180:])]
    got = {r.doc_id: tuple(r)[1:] for r in exact_copies.find_copies(loads, "doc_id", "text").collect()}
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(SPACES, " ", text or ""), []).append(i)
    assert got == {i: (g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_exact_copies_with_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a"), (None, "b")], "doc_id long, text string")
    rows = exact_copies.find_copies([df], "doc_id", "text").select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, rows), key=str) == [(2, 2, 3, True), (2, 2, 3, True), (None, 2, 3, False), (None, None, 1, True)]


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_words_equal_brute_force(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé😀", k=rng.randrange(1, 8))) for _ in range(300)}
    for size in (63, 64, 65, 66, 67, 400):
        base = "".join(rng.choices("ab", k=size))
        words |= {base, base[1:], base[:-1], base[: size // 2] + "c" + base[size // 2 :], "c" + base[1:], base + "b", base[:-1] + "c"}
    words = sorted(words)
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_variants_follow_forms_to_the_root(spark):
    counts = [("letter", 1000), ("lettre", 5), ("leter", 100), ("lter", 20), ("better", 1000), ("lettar", 300), ("alone", 7)]
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert got["lter"] == ("leter", "letter", 20, 1, 100)
    assert got["leter"] == ("letter", "letter", 100, 2, 1000)
    assert got["letter"] == (None, "letter", 1000, 3, None)
    assert got["lettar"] == (None, "lettar", 300, 1, None)
    assert got["alone"] == (None, "alone", 7, 0, None)
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_words_are_counted_in_blocks_as_in_whole_texts(spark, monkeypatch):
    text = "Größe, GRÖSSE größe! abcdef ÀÉabcd " * 5 + "x" * 50
    df = spark.createDataFrame([(text,), (None,), ("",), ("123 456",)], "text string")
    whole = {tuple(r) for r in spelling.word_counts(df, "text", 5, 2).collect()}
    assert whole == {("größe", 10), ("grÖsse", 5), ("abcdef", 5), ("ÀÉabcd", 5)}
    monkeypatch.setattr(spelling, "BLOCK_CHARS", 7)
    assert sorted(spelling._words(text, 5)) == sorted(w for w in re.findall(r"[A-Za-zÀ-ÿ]+", text) if len(w) >= 5)


def test_document_jobs_cover_every_document(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    copies = jobs.document_exact_copies(spark, sf001)
    assert copies.count() == docs.count() and copies.where("kept and keep_id != doc_id").isEmpty()
    audit = jobs.document_filter_audit(spark, sf001)
    assert audit.where("step = 1").selectExpr("sum(kept + removed) / 120").first()[0] == docs.count()
