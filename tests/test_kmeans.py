import math

from wordmill.functions.vectors import dense_vector, sparse_vector
from wordmill.ml.kmeans import NearestCentreModel, fit_centres

# The nine three-dimensional demo points.
POINTS = [(v, v, v) for v in (0.0, 0.1, 0.2, 9.0, 9.1, 9.2)] + [(500.0, 200.0, 32.0), (400.0, 2.5, 40.0), (17.0, 18.0, 19.0)]


def _vectors(spark, rows):
    df = spark.createDataFrame(rows, "id long, features array<double>")
    return df.withColumn("features", dense_vector("features"))


def test_demo_points_centres_and_cost(spark, scratch_dir):
    df = _vectors(spark, [(i, list(p)) for i, p in enumerate(POINTS)])
    centres = fit_centres(df, "features", 2, seed=1)
    assert [round(x, 5) for x in centres[0]] == [6.37143, 6.51429, 6.65714]
    assert [round(x, 5) for x in centres[1]] == [450.0, 101.25, 36.0]
    model = NearestCentreModel(centres=centres)
    scored = model.transform(df)
    cost = sum(r["dist_sq"] for r in scored.collect())
    assert abs(cost - 25363.185) < 1e-2
    model.write().save(f"{scratch_dir}/km")
    reloaded = NearestCentreModel.load(f"{scratch_dir}/km")
    q = _vectors(spark, [(0, [1.0, 2.0, 3.0])])
    assert reloaded.transform(q).first()["prediction"] == 0
    key = lambda r: (r["id"], r["prediction"], r["dist_sq"])
    assert sorted(map(key, reloaded.transform(df).collect())) == sorted(map(key, scored.collect()))


def test_laws_nearest_and_mean(spark):
    df = _vectors(spark, [(i, [float(i % 7), float((i * 3) % 11)]) for i in range(200)])
    centres = fit_centres(df, "features", 3, seed=5)
    scored = NearestCentreModel(centres=centres).transform(df).collect()
    members = {k: [] for k in range(3)}
    for r in scored:
        x = list(r["features"])
        d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centres]
        best = min(range(3), key=lambda k: (d[k], k))
        assert r["prediction"] == best and math.isclose(r["dist_sq"], d[best], abs_tol=1e-9)
        members[best].append(x)
    for k, xs in members.items():
        mean = [sum(col) / len(xs) for col in zip(*xs)]
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(mean, centres[k]))


def test_sparse_distances_without_densifying(spark):
    df = spark.createDataFrame([(4, [0, 3], [1.0, 2.0]), (4, [], [])], "size int, idx array<int>, val array<double>")
    vecs = df.select(sparse_vector("size", "idx", "val").alias("features"))
    model = NearestCentreModel(centres=[[1.0, 0.0, 0.0, 2.0], [0.5, 0.5, 0.5, 0.5]])
    got = [(r["prediction"], r["dist_sq"]) for r in model.transform(vecs).collect()]
    assert got[0] == (0, 0.0)
    assert got[1][0] == 1 and math.isclose(got[1][1], 1.0)


def test_equidistant_point_goes_to_lowest_id(spark):
    df = _vectors(spark, [(0, [1.0])])
    model = NearestCentreModel(centres=[[0.0], [2.0]])
    assert model.transform(df).first()["prediction"] == 0


def test_polishing_fallback_reaches_means(spark):
    from wordmill.ml.kmeans import _polish

    df = _vectors(spark, [(i, [float(i % 10), float(i // 10)]) for i in range(100)])
    centres = _polish(df, "features", [[0.0, 0.0], [1.0, 1.0]], 200)
    scored = NearestCentreModel(centres=centres).transform(df).collect()
    for k in range(2):
        xs = [list(r["features"]) for r in scored if r["prediction"] == k]
        mean = [sum(c) / len(xs) for c in zip(*xs)]
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(mean, centres[k]))
