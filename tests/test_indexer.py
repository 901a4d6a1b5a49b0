import pytest
from pyspark.ml import Pipeline, PipelineModel

from wordmill.ml.indexer import SimpleIndexer
from wordmill.ml.token_count import TokenCount

def test_indexes_follow_code_points_and_even_ones_are_flagged(spark):
    # made-up names: case, accents and blanks make different values
    names = ["zoe", "Zoe", "", "Émile", "zoe", " zoe", "emile", "zoe", "Émile", "ZOE", "emile "]
    df = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    rows = SimpleIndexer(inputCol="name").fit(df).transform(df).orderBy("id").collect()
    order = sorted(set(names), key=lambda name: name.encode())
    assert [r["index"] for r in rows] == [float(order.index(name)) for name in names]
    assert [r["OddEven Result"] for r in rows] == [1 - order.index(name) % 2 for name in names]


def test_null_is_indexed_last_and_unseen_values(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "name string")
    model = SimpleIndexer(inputCol="name", outputCol="i", flagCol="f").fit(df)
    got = {r["name"]: r["i"] for r in model.transform(df).collect()}
    assert got == {"a": 0.0, "b": 1.0, None: 2.0}
    unseen = spark.createDataFrame([("c",), ("a",)], "name string")
    with pytest.raises(Exception):
        model.transform(unseen).collect()
    model.setHandleInvalid("skip")
    assert [r["i"] for r in model.transform(unseen).collect()] == [0.0]
    model.setHandleInvalid("keep")
    assert sorted(r["i"] for r in model.transform(unseen).collect()) == [0.0, 3.0]


def test_rejects_non_string_input_and_empty_table(spark):
    df = spark.createDataFrame([(1,)], "name int")
    with pytest.raises(TypeError):
        SimpleIndexer(inputCol="name").fit(df)
    empty = spark.createDataFrame([], "name string")
    model = SimpleIndexer(inputCol="name").fit(empty)
    assert model.vocabulary.count() == 0


def test_pipeline_with_custom_stages_saves_and_reloads(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a b", "x"), (2, " c", "y"), (3, "", "x")], "id int, happy_pandas string, tag string")
    pipe = Pipeline(stages=[TokenCount(), SimpleIndexer(inputCol="tag", outputCol="tag_index", flagCol="even")])
    fitted = pipe.fit(df)
    fitted.write().save(f"{scratch_dir}/pipe")
    loaded = PipelineModel.load(f"{scratch_dir}/pipe")
    a = sorted(map(tuple, fitted.transform(df).collect()))
    b = sorted(map(tuple, loaded.transform(df).collect()))
    assert a == b
    assert [r["happy_panda_counts"] for r in loaded.transform(df).orderBy("id").collect()] == [2, 2, 1]
