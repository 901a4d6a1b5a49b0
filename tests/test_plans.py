"""Plan checks: JVM-only expressions, pruned scans, pushed filters, no single-partition sort."""

from wordmill.plans import corpus, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_is_jvm_only_and_pruned(spark, sf001):
    plan = _plan(corpus.word_frequencies(corpus.corpus_lines(spark, sf001)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "HashAggregate" in plan


def test_row_index_avoids_single_partition_window(spark, sf001):
    """Rows are range-partitioned; only the table of per-partition counts (one row per
    partition) is gathered to turn counts into offsets."""
    lines = _plan(messages.message_row_index(spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[__wm_part" in lines[i + 1]


def test_text_features_read_only_needed_columns(spark, sf001):
    plan = _plan(messages.message_text_features(spark, sf001))
    # The first delivered copy is chosen by ingested_at, then mailbox, then text.
    assert "ReadSchema: struct<msg_id:bigint,mailbox:string,ingested_at:timestamp,text:string>" in plan


def test_top_k_limits_before_grouping_a_hot_key(spark, sf001):
    """Per-file top words are cut to k within (file, shard) and before every exchange, so a
    file holding most lines never sends all of its words to one task."""
    from wordmill.plans import corpus

    plan = _plan(corpus.top_words_per_path(spark, sf001))
    assert "__wm_shard" in plan
    assert plan.count("WindowGroupLimit") >= 2
