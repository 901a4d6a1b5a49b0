import math

from wordmill.plans.wide import sparse_naive_bayes_wide


def test_scores_equal_the_direct_formula_and_bad_rows_are_left_out(spark, scratch_dir):
    # made-up rows: feature 0 stands in nearly every one, and the last six break a rule each
    good = [(1, 0.0, [0, 2], [1.0, 3.0]), (2, 1.0, [0, 5], [2.0, 0.0]), (3, 1.0, [0, 2, 7], [1.0, 1.0, 1.0]), (4, 0.0, [], [])]
    bad = [(5, 2.0, [0], [1.0]), (6, 1.0, [3, 2], [1.0, 1.0]), (7, 0.0, [9], [1.0]), (8, 0.0, [1], [1.0, 2.0]), (9, None, [1], [1.0]), (10, 0.0, None, [1.0])]
    df = spark.createDataFrame(good + bad, "row_id long, label double, indices array<int>, values array<double>")
    df.write.parquet(f"{scratch_dir}/wide_rows.parquet")
    got = {r.row_id: r for r in sparse_naive_bayes_wide(spark, scratch_dir, width=9).collect()}
    assert set(got) == {1, 2, 3, 4}
    held = {i: {j for j, v in zip(js, vs) if v} for i, _, js, vs in good}
    for row, _, _, _ in good:
        raws = []
        for c in (0.0, 1.0):
            own = [i for i, label, _, _ in good if label == c]
            raw = math.log(len(own)) - math.log(len(good) + 2)
            for j in range(9):
                p = (sum(j in held[i] for i in own) + 1) / (len(own) + 2)
                raw += math.log(p if j in held[row] else 1 - p)
            raws.append(raw)
        assert math.isclose(got[row].raw_0, raws[0], rel_tol=1e-12) and math.isclose(got[row].raw_1, raws[1], rel_tol=1e-12)
        assert got[row].prediction == float(got[row].raw_1 > got[row].raw_0)
