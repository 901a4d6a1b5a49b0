"""Search, similar strings, keywords, text files and the as-of join against brute force.  All rows are made up."""

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wordmill.operators.asof import last_before
from wordmill.operators.similar_strings import similar_pairs
from wordmill.plans import search, text_files, wiki


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_similar_pairs_equal_brute_force(spark, most):
    rng = random.Random(most)
    words = {"", "a", "é😀"} | {"".join(rng.choices("abé", k=rng.randrange(1, 7))) for _ in range(80)}
    for size in (15, 16, 17, 18, 19, 20, 60):
        base = "".join(rng.choices("abcd", k=size))
        words |= {base, base[1:], base[2:], base[:-2], "xy" + base, base[: size // 2] + "z" + base[size // 2 :], "x" + base[1:-1] + "y", base[1:] + "w"}
    words = sorted(words)
    df = spark.createDataFrame([(w,) for w in [*words, None, words[3]]], "name string")
    want = [(a, b, d) for i, a in enumerate(words) for b in words[i + 1 :] if abs(len(a) - len(b)) <= most and (d := edit_distance(a, b)) <= most]
    assert sorted(map(tuple, similar_pairs(df, "name", most).collect())) == want


def test_last_before_carries_values_over_many_ranges(spark):
    rng = random.Random(8)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, rng.choice(["hot", "hot", "hot", "b", None]), start + dt.timedelta(minutes=rng.randrange(150)), rng.choice([None, None, 0, 1])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, who string, at timestamp, flag int")
    found = F.when(F.col("flag").isNotNull(), F.struct("id", "flag"))
    got = {r["id"]: r["last"] and tuple(r["last"]) for r in last_before(df, "who", "at", found, "last", num_partitions=16).collect()}
    for i, who, at, _ in rows:
        earlier = [(t, j, flag) for j, w, t, flag in rows if w == who and who is not None and t < at and flag is not None]
        assert got[i] == (max(earlier)[1:] if earlier else None)


def test_text_files_give_back_any_path_and_break_lines(spark, scratch_dir):
    paths = ["a/b c.txt", "ä=%41?*{x}[y]\n", "x" * 400, "", "A/B C.txt", "."]
    values = ["a b  c ", "", "   ", "one\rtwo\r\nthree", "ends\r", "ends\n", "\n", "tab\tin"]
    rows = [(p, i, v) for p in paths for i, v in enumerate(values)] + [(paths[0], 0, values[0])]
    spark.createDataFrame(rows, "path string, line_no long, value string").write.parquet(f"{scratch_dir}/corpus_lines.parquet")
    got = text_files.text_file_word_index(spark, scratch_dir, f"{scratch_dir}/files")
    assert_same(got, duck(scratch_dir), text_files.TEXT_FILE_WORD_INDEX_SQL)
    assert {r["path"] for r in got.collect()} == set(paths)


@pytest.mark.parametrize("sample", [1, 50])
def test_search_equals_a_full_scan_whatever_the_first_score(spark, scratch_dir, sample):
    rng = random.Random(sample)
    terms = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(terms, [1 / (i + 1) for i in range(60)], k=rng.randrange(1, 60))) for _ in range(300)] + [None, "", "W1 w1"]
    items = [" ".join(rng.sample(terms, 6)) for _ in range(12)] + ["W1, w1", None, "unknown"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    search.write_search_index(spark.read.parquet(f"{scratch_dir}/documents.parquet"), "doc_id", "text", f"{scratch_dir}/index")
    got = search.search(spark.read.parquet(f"{scratch_dir}/benchmark.parquet"), "item_id", "text", f"{scratch_dir}/index", sample=sample)
    assert_same(got, duck(scratch_dir), search.DOCUMENT_SEARCH_SQL)


def test_search_moves_postings_once_and_serves_many_queries_too(spark, scratch_dir, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 90}" for _ in range(30)) for _ in range(200)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, t[:40]) for i, t in enumerate(texts[:15])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = search.document_search(spark, scratch_dir)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning(doc_id") == 1
    assert_same(got, duck(scratch_dir), search.DOCUMENT_SEARCH_SQL)
    monkeypatch.setattr(search, "BROADCAST_TERMS", 0)
    monkeypatch.setattr(search, "TASK_MATCHES", 1000)
    assert_same(search.document_search(spark, scratch_dir), duck(scratch_dir), search.DOCUMENT_SEARCH_SQL)


def test_search_index_counts_terms_where_the_documents_are(spark, scratch_dir, monkeypatch):
    texts = ["b a b", "", None, "ä b a-a a", "b a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plans, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        plans[path.rpartition("/")[2]] = self._df._jdf.queryExecution().executedPlan().toString()
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    search.write_search_index(docs, "doc_id", "text", f"{scratch_dir}/index")
    assert "Exchange" not in plans["postings"]
    got = spark.read.parquet(f"{scratch_dir}/index/postings").collect()
    assert sorted((r["doc_id"], r["term"]) for r in got) == [(0, "a"), (0, "b"), (3, "a"), (3, "b"), (4, "a"), (4, "b")]


def test_search_takes_rows_with_the_same_key_and_size_as_one_document(spark, scratch_dir):
    rows = [(1, "a b b"), (1, "a b b"), (1, "a"), (2, "a c"), (None, "b c"), (None, "b c"), (3, "d")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, "a b"), (2, "c")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = search.document_search(spark, scratch_dir).orderBy("item_id", "rank")
    assert got.where("doc_id IS NOT NULL").count() == 3
    assert_same(got, duck(scratch_dir), search.DOCUMENT_SEARCH_SQL)


def test_page_keywords_equal_brute_force(spark, sf001):
    latest = {}
    for r in wiki.parse_pages(wiki.wiki_page_records(spark, sf001), need_id=True).valid.collect():
        order = (r["revised_at"] or dt.datetime.min, r["dump_file"], r["ordinal"])
        latest[r["page_id"]] = max(latest.get(r["page_id"], (order, r["text"])), (order, r["text"]))
    words = {page: Counter(re.findall("[a-z0-9_]+", text.lower())) for page, (_, text) in latest.items()}
    held = Counter(w for counts in words.values() for w in counts)
    want = []
    for page, counts in words.items():
        weights = sorted((-round(f * math.log((len(words) + 1) / (held[w] + 1)), 6), w) for w, f in counts.items())
        want += [(page, i, w, -weight) for i, (weight, w) in enumerate(weights[:5], 1)]
    got = sorted(map(tuple, wiki.wiki_page_keywords(spark, sf001).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)]
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(got, sorted(want), strict=True))
