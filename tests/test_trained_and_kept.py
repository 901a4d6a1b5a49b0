"""Jobs that keep a model or a table in storage and go on from there."""

from math import log

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from wordmill.plans import messages, vectors, wiki


def test_unlabelled_messages_get_the_class_with_the_largest_score(spark, sf001):
    got = {r["msg_id"]: r for r in messages.unlabelled_message_spam(spark, sf001).collect()}
    kinds = {r["msg_id"]: r["is_spam"] for r in messages.distinct_messages(spark, sf001, extra=("is_spam",)).where("text is not null").collect()}
    assert set(got) == {key for key, kind in kinds.items() if kind is None}
    counts = {key: [0] * 20 for key in kinds}
    for r in messages.message_text_features(spark, sf001).collect():
        counts[r["msg_id"]][r["bucket"]] = r["count"]
    classes = sorted({kind for kind in kinds.values() if kind is not None})
    members = {c: [counts[key] for key, kind in kinds.items() if kind == c] for c in classes}
    n = sum(map(len, members.values()))
    sums = {c: [sum(column) for column in zip(*members[c])] for c in classes}
    for key, row in got.items():
        raw = {
            c: log(len(members[c]) + 1) - log(n + len(classes)) + sum(x * (log(s + 1) - log(sum(sums[c]) + 20)) for x, s in zip(counts[key], sums[c]))
            for c in classes
        }
        assert abs(row["max_raw"] - max(raw.values())) < 1e-6
        assert abs(raw[row["prediction"]] - max(raw.values())) < 1e-6


def test_the_smallest_loss_is_chosen_and_its_model_saved(spark, sf001, scratch_dir):
    rows = vectors.logreg_regularisation_choice(spark, sf001, model_dir=f"{scratch_dir}/model").collect()
    assert [r["reg_param"] for r in rows] == [0.01, 0.1, 1.0]
    best = min(rows, key=lambda r: r["log_loss"])
    assert [r for r in rows if r["chosen"]] == [best]
    assert all(0 <= r["auc"] <= 1 for r in rows)
    assert LogisticRegressionModel.load(f"{scratch_dir}/model").getRegParam() == best["reg_param"]


def test_two_loads_of_the_page_table_equal_one(spark, sf001, scratch_dir):
    table = wiki.wiki_page_table_upsert(spark, sf001, rejected_dir=f"{scratch_dir}/rejected")
    once = wiki.latest_pages(wiki.parse_pages(wiki.wiki_page_records(spark, sf001)).valid.where("page_id is not null"))
    assert sorted(map(str, table.drop("run").collect())) == sorted(map(str, once.collect()))
    files = sorted(r[0] for r in spark.read.parquet(f"{sf001}/wiki_dump_lines.parquet").select("dump_file").distinct().collect())
    early = files[: (len(files) + 1) // 2]
    assert table.where((F.col("run") == 1) != F.col("dump_file").isin(early)).count() == 0
    aside = spark.read.parquet(f"{scratch_dir}/rejected").where("outcome = 'rejected'")
    assert aside.where("dump_file is null or ordinal is null or record is null or reason is null").isEmpty()
