from pyspark.sql import functions as F

from wordmill.functions.numbers import add_one, binary_label, even_flag, parse_decimal, parse_int_truncated, repeat_string


def test_parse_decimal_and_int(spark):
    cases = {
        "2.5": (2.5, 2), "-2.5": (-2.5, -2), "1e2": (100.0, 100), "2147483648": (2147483648.0, None),
        "x": (None, None), "NaN": (None, None), "n/a": (None, None), "": (None, None),
        "1e400": (None, None), ".5": (0.5, 0), "+3": (3.0, 3), "1,5": (None, None), " 1": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    for r in df.select("v", parse_decimal("v").alias("d"), parse_int_truncated("v").alias("i")).collect():
        assert (r["d"], r["i"]) == cases[r["v"]], r["v"]


def test_row_functions(spark):
    df = spark.createDataFrame(
        [("M", 2.0, 1, "ab", 3), ("m", 3.0, 5, "x", 0), (None, None, None, "y", -1)],
        "g string, x double, n int, s string, k int",
    )
    rows = df.select(
        binary_label("g").alias("label"), even_flag("x").alias("even"), add_one("n").alias("n1"),
        repeat_string("s", "k").alias("rep"),
    ).collect()
    assert [r["label"] for r in rows] == [1.0, 0.0, 0.0]
    assert [r["even"] for r in rows] == [1, 0, None]
    assert [r["n1"] for r in rows] == [2, 6, None]
    assert [r["rep"] for r in rows] == ["ababab", "", ""]
