import pytest
from pyspark.sql import functions as F

from wordmill.sources.delimited import delimited_fields, typed_sample
from wordmill.sources.labeled_points import parse_labeled_points, read_labeled_points, write_labeled_points
from wordmill.sources.libsvm import parse_libsvm, with_common_size
from wordmill.sources.points import parse_points


def test_points_parse(spark):
    # Made-up lines, several deliberately malformed.
    rows = [(1, "1 2 3"), (2, " 1.5  -2 3e1 "), (3, "\t4 5 6"), (4, "1 2"), (5, "1 2 3 4"), (6, "NaN 1 2"),
            (7, "1,2,3"), (8, ""), (9, "n/a"), (10, "1e400 1 1")]
    parsed = parse_points(spark.createDataFrame(rows, "point_id long, value string"))
    valid = {r["point_id"]: r["features"] for r in parsed.valid.collect()}
    assert valid == {1: [1.0, 2.0, 3.0], 2: [1.5, -2.0, 30.0], 3: [4.0, 5.0, 6.0]}
    rejected = {r["point_id"]: r["reason"] for r in parsed.rejected.collect()}
    assert set(rejected) == {4, 5, 6, 7, 8, 9, 10}
    assert all(rejected.values())


def test_labeled_points_parse(spark):
    # Made-up lines, several deliberately malformed.
    rows = [
        (1, "(1.0,(5,[0,3],[2.0,4.5]))"),
        (2, " ( 0.0 , ( 4 , [ 1 , 2 ] , [ 1.0 , 2.0 ] ) ) "),
        (3, "(1.0,(3,[],[]))"),
        (4, "(1.0,(3,[3],[1.0]))"),
        (5, "(1.0,(3,[2,1],[1.0,1.0]))"),
        (6, "(1.0,(3,[0,1],[1.0]))"),
        (7, "(1.0,(3,[0],[1.0])"),
        (8, ""),
        (9, "(1.0,(3,[1 2],[1.0,1.0]))"),
        (10, "(1.0,(3,[1,1],[1.0,1.0]))"),
    ]
    parsed = parse_labeled_points(spark.createDataFrame(rows, "line_id long, value string"))
    valid = {r["line_id"]: (r["label"], r["size"], r["indices"], r["values"]) for r in parsed.valid.collect()}
    assert valid == {1: (1.0, 5, [0, 3], [2.0, 4.5]), 2: (0.0, 4, [1, 2], [1.0, 2.0]), 3: (1.0, 3, [], [])}
    assert {r["line_id"] for r in parsed.rejected.collect()} == {4, 5, 6, 7, 8, 9, 10}


def test_labeled_points_round_trip(spark, scratch_dir):
    rows = [(i, f"({i % 2}.0,(8,[{i % 8}],[{i}.5]))") for i in range(40)] + [(99, "(0.0,(8,[],[]))"),
                                                                            (100, "(1.0,(8,[1,7],[1e-05,123456789.0]))")]
    parsed = parse_labeled_points(spark.createDataFrame(rows, "line_id long, value string"))
    path = f"{scratch_dir}/points"
    write_labeled_points(parsed.valid.repartition(3), path)
    back = read_labeled_points(spark, path)
    assert back.rejected.count() == 0
    key = lambda r: (r["label"], r["size"], tuple(r["indices"]), tuple(r["values"]))
    assert sorted(map(key, back.valid.collect())) == sorted(map(key, parsed.valid.collect()))
    text = {r["value"] for r in spark.read.text(path).collect()}
    assert "(0.0,(8,[],[]))" in text and "(1.0,(8,[1,7],[1.0E-5,1.23456789E8]))" in text
    with pytest.raises(Exception):
        write_labeled_points(parsed.valid, path)


def test_libsvm_parse(spark):
    # Made-up lines, several deliberately malformed.
    rows = [
        (1, "1 1:2 3:4"), (2, "0 2:1.5  "), (3, "1.0 4:1"), (4, ""), (5, "# comment"), (6, "x 1:1"),
        (7, "1 0:1"), (8, "1 3:1 2:1"), (9, "1  2:1"), (10, "2"), (11, "1 2:1 2:3"), (12, "1 5:-1"),
    ]
    parsed = parse_libsvm(spark.createDataFrame(rows, "line_id long, value string"))
    valid = {r["line_id"]: (r["label"], r["indices"], r["values"]) for r in parsed.valid.collect()}
    assert valid == {
        1: (1.0, [0, 2], [2.0, 4.0]), 2: (0.0, [1], [1.5]), 3: (1.0, [3], [1.0]), 10: (2.0, [], []),
        12: (1.0, [4], [-1.0]),
    }
    sized = with_common_size(parsed.valid)
    assert {r["size"] for r in sized.collect()} == {5}
    strict = parse_libsvm(spark.createDataFrame(rows, "line_id long, value string"), non_negative=True)
    assert 12 not in {r["line_id"] for r in strict.valid.collect()}


def test_delimited_fields_and_casts(spark):
    # Made-up lines, several deliberately malformed.
    rows = [(1, "0 1 2 3"), (2, "1  2 3"), (3, ""), (4, "2 2.5 1e2 2147483648"), (5, "1 x 3 4 5"), (6, " 1 2"),
            (7, "1.0 1 2 3 ")]
    fields = delimited_fields(spark.createDataFrame(rows, "line_id long, value string"))
    got = {r["line_id"]: tuple(r)[1:] for r in fields.collect()}
    assert 3 not in got
    assert got[1] == ("0", "1", "2", "3")
    assert got[2] == ("1", None, "2", "3")
    assert got[6] == (None, "1", "2", None)
    assert got[5] == ("1", "x", "3", "4")
    typed = {r["line_id"]: tuple(r)[1:] for r in typed_sample(fields).collect()}
    assert typed[4] == (2.0, 2, 100, None)
    assert typed[5] == (1.0, None, 3, 4)
    assert typed[7] == (1.0, 1, 2, 3)


def test_file_readers(spark, scratch_dir):
    from pyspark.ml.functions import vector_to_array

    from wordmill.sources.files import read_delimited, read_libsvm_file, read_text_lines

    text = f"{scratch_dir}/a.txt"
    with open(text, "w") as fh:
        fh.write("first line\n\n    indented\nlast")
    assert [r["value"] for r in read_text_lines(spark, text).collect()] == ["first line", "", "    indented", "last"]
    sample = f"{scratch_dir}/s.txt"
    with open(sample, "w") as fh:
        fh.write("0 1 2 3\n1  2 3\n")
    rows = read_delimited(spark, sample, n_fields=4).collect()
    assert [tuple(r) for r in rows] == [("0", "1", "2", "3"), ("1", None, "2", "3")]
    svm = f"{scratch_dir}/l.txt"
    with open(svm, "w") as fh:
        fh.write("1 1:2 3:4\n0 2:1\n")
    got = read_libsvm_file(spark, svm, num_features=4).select("label", vector_to_array("features").alias("x")).collect()
    assert [(r["label"], r["x"]) for r in got] == [(1.0, [2.0, 0.0, 4.0, 0.0]), (0.0, [0.0, 1.0, 0.0, 0.0])]


def test_training_shape_rejects_ragged_and_fractional(spark, scratch_dir):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from wordmill.plans.sparse import sparse_training_shape

    def shape_of(lines):
        folder = f"{scratch_dir}/shape-{len(os.listdir(scratch_dir))}"
        os.makedirs(folder)
        table = pa.table({"line_id": list(range(len(lines))), "value": lines})
        pq.write_table(table, f"{folder}/sparse_lines.parquet")
        return sparse_training_shape(spark, folder).collect()

    # Made-up sparse lines.
    assert [tuple(r) for r in shape_of(["(0.0,(4,[1],[1.0]))", "(2.0,(4,[],[]))", "bad"])] == [(3, 4, 2)]
    with pytest.raises(Exception):
        shape_of(["(0.0,(4,[1],[1.0]))", "(1.0,(5,[1],[1.0]))"])
    with pytest.raises(Exception):
        shape_of(["(0.5,(4,[1],[1.0]))"])
    with pytest.raises(Exception):
        shape_of(["(-1.0,(4,[1],[1.0]))"])


def test_line_table_from_files_feeds_the_corpus_jobs(spark, scratch_dir):
    import os

    from wordmill.plans.corpus import word_frequencies
    from wordmill.sources.files import read_line_table

    folder = f"{scratch_dir}/texts"
    os.makedirs(folder)
    lines_a = [f"line {i} of a" if i % 7 else "" for i in range(1, 2001)]
    with open(f"{folder}/a.txt", "w") as fh:
        fh.write("\n".join(lines_a) + "\n")
    with open(f"{folder}/b.txt", "w") as fh:
        fh.write("only  line\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = read_line_table(spark, folder)
        rows = sorted((os.path.basename(r["path"]), r["line_no"], r["value"]) for r in table.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r for r in rows if r[0] == "a.txt"] == [("a.txt", i + 1, v) for i, v in enumerate(lines_a)]
    assert [r for r in rows if r[0] == "b.txt"] == [("b.txt", 1, "only  line")]
    counts = {r["word"]: r["count"] for r in word_frequencies(table).collect()}
    assert counts["of"] == 2000 - 2000 // 7 and counts[""] == 2000 // 7 + 1
