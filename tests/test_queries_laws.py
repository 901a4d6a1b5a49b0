"""Laws of jobs whose results have no closed form, checked at sf0.01."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from wordmill.plans import corpus, documents, libsvm, messages, people, points, samples, sparse, vectors, wiki
from wordmill.session import read_table


def test_holdout_counts_add_up(spark, sf01):
    n_docs = duckdb.sql(
        f"SELECT count(*) FROM '{sf01}/documents.parquet' d JOIN '{sf01}/labels.parquet' l USING (doc_id) "
        "WHERE d.text IS NOT NULL AND l.quality IS NOT NULL"
    ).fetchall()[0][0]
    row = documents.document_quality_naive_bayes(spark, sf01).first()
    assert row["n_train"] + row["n_test"] == n_docs and 0 <= row["accuracy"] <= 1
    for job in (messages.message_spam_naive_bayes, messages.message_spam_logreg, vectors.vector_logreg_holdout,
                people.people_gender_logreg, libsvm.libsvm_multinomial_nb_holdout):
        r = job(spark, sf01).first()
        n = r["n_train"] + r["n_test"]
        assert abs(r["n_train"] / n - 0.6) <= 3 * math.sqrt(0.24 / n) + 1e-9, job.__name__
        assert 0 <= r["accuracy"] <= 1


def test_message_split_is_stable(spark, sf01):
    a = messages.message_holdout_split(spark, sf01)
    b = messages.message_holdout_split(spark, sf01)
    assert a.exceptAll(b).count() == 0
    c = messages.message_holdout_split(spark, sf01, seed=99)
    assert c.exceptAll(a).count() > 0


def test_clusterings_follow_their_laws(spark, sf01):
    scored = points.kmeans_model_reload_score(spark, sf01)
    pts = points.point_vectors(spark, sf01)
    rows = scored.join(pts, "point_id").collect()
    for k in (0, 1):
        xs = [r["features"] for r in rows if r["prediction"] == k]
        assert xs
    report = {r["cluster"]: r for r in points.points_kmeans_save_reload(spark, sf01).collect()}
    assert report[0]["x"] <= report[1]["x"]
    assert report[0]["size"] + report[1]["size"] == len(rows)
    assert sum(r["holds_query"] for r in report.values()) == 1
    cost = sum(r["dist_sq"] for r in rows)
    assert math.isclose(cost, report[0]["cost"], rel_tol=1e-9)
    for k in (0, 1):
        xs = [r["features"] for r in rows if r["prediction"] == k]
        mean = [sum(c) / len(xs) for c in zip(*xs)]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(mean, (report[k]["x"], report[k]["y"], report[k]["z"])))


def test_approximate_words_within_bounds(spark, sf01):
    exact = {r["word"]: r["count"] for r in corpus.corpus_word_frequencies(spark, sf01).collect()}
    total = sum(exact.values())
    top = [(r["word"], r["count"]) for r in corpus.approx_top_words(spark, sf01).collect()]
    c20 = sorted(exact.values(), reverse=True)[19]
    for w, c in top:
        assert abs(c - exact[w]) <= 0.001 * total and exact[w] >= c20 - 0.002 * total
    reported = {w for w, _ in top}
    assert all(w in reported for w, c in exact.items() if c > c20 + 0.002 * total)
    distinct = {r["path"]: r["distinct_words"] for r in corpus.approx_distinct_words(spark, sf01).collect()}
    assert abs(distinct[None] - len(exact)) <= 0.05 * len(exact)


def test_text_clustering_laws_and_unseen_text(spark, sf01):
    from wordmill.functions.text import word_tokens
    from tests.brute_force import bucket

    scored = {r["msg_id"]: r for r in messages.message_text_clustering(spark, sf01).collect()}
    texts = {r["msg_id"]: r["text"] for r in messages.distinct_messages(spark, sf01).where("text IS NOT NULL").collect()}
    assert set(scored) == set(texts)
    unseen = messages.message_unseen_assignment(spark, sf01).first()
    assert unseen["prediction"] in (0, 1) and unseen["dist_sq"] >= 0
    tokens = [r["t"] for r in spark.createDataFrame([("hello spam spam",)], "text string").select(word_tokens("text").alias("t")).collect()]
    assert [bucket(t, 20) for t in tokens[0]] == [8, 13, 13]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "table,job",
    [("point_lines", points.point_vectors), ("sparse_lines", sparse.sparse_points_dense), ("libsvm_lines", libsvm.libsvm_rows)],
)
def test_jobs_set_aside_every_line_they_leave_out(spark, data_root, scratch_dir, scale, table, job):
    lines = read_table(spark, f"{data_root}/{scale}", table)
    key = lines.columns[0]
    valid = job(spark, f"{data_root}/{scale}", out_dir=f"{scratch_dir}/out")
    aside = spark.read.parquet(f"{scratch_dir}/out").where("outcome = 'rejected'")
    assert aside.where("reason is null").isEmpty() and not aside.isEmpty()
    assert valid.count() + aside.count() == lines.count()
    assert aside.select(key, "value").exceptAll(lines.select(key, "value")).isEmpty()
    assert valid.join(aside, key, "left_semi").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_job_writes_label_counts_and_the_lines_left_out(spark, data_root, scratch_dir, scale):
    d = f"{data_root}/{scale}"
    scored = samples.delimited_sample_naive_bayes(spark, d, out_dir=f"{scratch_dir}/out")
    counts = {r["label"]: r["count"] for r in spark.read.parquet(f"{scratch_dir}/out/label_counts").collect()}
    assert counts == {r["label"]: r["count"] for r in scored.groupBy("label").count().collect()}
    aside = spark.read.parquet(f"{scratch_dir}/out/lines").where("outcome = 'rejected' and reason is not null")
    assert sum(counts.values()) + aside.count() == samples.sample_fields(spark, d).count()


def test_wiki_jobs_set_aside_malformed_records(spark, scratch_dir):
    # made-up export file with one deliberately broken record and one without an id
    good, broken, unnamed = "<page><id>1</id></page>", "<page><id>2</page>", "<page><title>x</title></page>"
    lines = spark.createDataFrame([("a", i, line) for i, line in enumerate((good, broken, unnamed), 1)], "dump_file string, line_no long, line string")
    lines.write.parquet(f"{scratch_dir}/wiki_dump_lines.parquet")
    for number, (job, kept) in enumerate([(wiki.wiki_page_fields, 2), (wiki.wiki_page_latest, 2), (wiki.wiki_page_table_upsert, 1)]):
        assert job(spark, scratch_dir, rejected_dir=f"{scratch_dir}/{number}").count() == kept
        aside = spark.read.parquet(f"{scratch_dir}/{number}").where("outcome = 'rejected'")
        assert {r["record"] for r in aside.collect()} == ({broken} if kept == 2 else {broken, unnamed})
