"""Sharding, url rules and neighbour search.  All rows are made up for the tests."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wordmill.llm import neighbours, shards, url_rules


def test_shards_share_slots_equally_and_few_rows_move(spark):
    names = [f"s{i}" for i in range(20)]
    before, after = shards.fill_table(names, 10_007), shards.fill_table(names[:-1], 10_007)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.1 * len(before)
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id long, shard string")
    rows = shards.assign(df, "id", names).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.id == 1}) == 1 and set(rows[0].asDict()) == {"id", "slot", "shard"}
    assert shards.assign(df.limit(0), "id", names).count() == 0


def test_url_rules_equal_brute_force(spark):
    hosts = ["a.net", "b.a.net", "net", "xnet", "A.NET", "c.b.a.net", "org", "", "a..net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q", "/en#x", "/e")] * 3 + [None, "", "a.net/en/", "x://y://z/"]
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.a.net", "/", "allow"), ("a.net", "/e", "block"), (None, "/", "block")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge(df, "page_id", "url", spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, r in got.items():
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h and f".{r.host}".endswith("." + h) and r.path.startswith(p)]
        want = max(fits)[2:] if fits else (None, "allow")
        assert (r.rule, r.verdict) == want, (urls[i], r)
    empty = url_rules.judge(df.limit(0), "page_id", "url", spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert empty.isEmpty() and empty.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert (got[len(urls) - 4].host, got[len(urls) - 1].host) == ("", "y:")


def test_neighbours_reach_brute_force_and_ties_go_to_smaller_ids(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 24))
    vectors[300:600] = vectors[300]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(df, "vec_id", "embedding", F.col("vec_id") % 50 == 0, k=10, leaf_rows=100).collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    hits = 0
    for query, mine in got.items():
        if query >= 1500:
            continue
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        ids = [mine[rank][1] for rank in range(1, 11)]
        hits += len(set(ids) & set(best.tolist()))
        assert all(np.isclose(mine[rank][0], distance[mine[rank][1]]) for rank in mine)
        if query == 300:
            assert ids == list(range(301, 311))
    assert len([q for q in got if q < 1500]) == 30 and hits >= 0.9 * 300
    assert neighbours.search(df.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0
