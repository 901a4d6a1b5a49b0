"""Laws of every k-means job, and the minimum that logistic regression looks for, checked with numpy at sf0.01."""

import re
from functools import lru_cache

import numpy as np
import pytest

from tests.brute_force import bucket
from wordmill.plans import documents, messages, points, sparse, vectors
from wordmill.session import read_table

cached_bucket = lru_cache(maxsize=None)(lambda token: bucket(token, 20))


def text_counts(text):
    counts = np.zeros(20)
    for token in re.findall("[a-z0-9_]+", text.lower()):
        counts[cached_bucket(token)] += 1
    return counts


def check_two_clusters(found, keys, features, first_centre_key):
    """``found`` maps keys to (prediction, dist_sq); ``keys`` and ``features`` are the rows that were clustered."""
    assert set(found) == set(keys)
    own = np.array([found[key][0] for key in keys])
    centres = np.array([features[own == c].mean(0) for c in (0, 1)])
    distances = ((features[:, None] - centres) ** 2).sum(2)
    np.testing.assert_allclose(distances[np.arange(len(own)), own], [found[key][1] for key in keys], rtol=1e-6, atol=1e-6)
    assert (distances[own == 0, 0] <= distances[own == 0, 1] * (1 + 1e-9)).all()
    assert (distances[own == 1, 1] <= distances[own == 1, 0] * (1 + 1e-9)).all()
    assert first_centre_key(centres[0]) < first_centre_key(centres[1])


def scored(df, key):
    return {r[key]: (r["prediction"], r["dist_sq"]) for r in df.collect()}


def test_sparse_clusters(spark, sf01):
    rows = sparse.sparse_points_dense(spark, sf01).collect()
    features = np.array([r["dense"] for r in rows])
    check_two_clusters(scored(sparse.sparse_kmeans(spark, sf01), "line_id"), [r["line_id"] for r in rows], features, lambda c: (-c.sum(), *c))


@pytest.mark.parametrize(
    "table,key,job", [("documents", "doc_id", documents.document_text_clusters), ("messages", "msg_id", messages.message_text_clustering)]
)
def test_text_clusters(spark, sf01, table, key, job):
    rows = [r for r in read_table(spark, sf01, table).select(key, "text").collect() if r["text"] is not None]
    check_two_clusters(scored(job(spark, sf01), key), [r[key] for r in rows], np.array([text_counts(r["text"]) for r in rows]), tuple)


def test_every_model_of_the_k_sweep(spark, sf01):
    features = np.array([r["features"] for r in points.point_vectors(spark, sf01).collect()])
    models = {}
    for r in points.points_kmeans_k_sweep(spark, sf01).orderBy("k", "cluster").collect():
        models.setdefault(r["k"], []).append(r)
    assert list(models) == [2, 3, 4, 5, 6]
    for k, rows in models.items():
        centres = np.array([[r["x"], r["y"], r["z"]] for r in rows])
        distances = ((features[:, None] - centres) ** 2).sum(2)
        own = distances.argmin(1)
        assert [r["size"] for r in rows] == np.bincount(own, minlength=k).tolist() and centres.tolist() == sorted(centres.tolist())
        np.testing.assert_allclose([r["cost"] for r in rows], distances.min(1).sum(), rtol=1e-9)
        np.testing.assert_allclose(centres, [features[own == c].mean(0) for c in range(k)], rtol=1e-6, atol=1e-6)


def exact_probabilities(features, labels, strength):
    """Newton's method on the mean logistic loss with a penalty on standardised coefficients."""
    spread = features.std(0, ddof=1)
    x = np.column_stack([(features - features.mean(0)) / spread, np.ones(len(features))])
    penalty, w = np.diag([strength] * features.shape[1] + [0.0]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (p - labels) / len(x) + penalty @ w)
    return 1 / (1 + np.exp(-x @ w))


def test_logistic_fits_are_near_the_exact_minimum(spark, sf01):
    rows = vectors.training_rows(spark, sf01).collect()
    features, labels = np.array([r["features"].toArray() for r in rows]), np.array([r["label"] for r in rows])
    found = {(r["row_id"], r["fit"]): r for r in vectors.logreg_param_override_fits(spark, sf01).collect()}
    assert len(found) == 2 * len(rows)
    for fit, strength, threshold in (("A", 0.01, 0.5), ("B", 0.1, 0.55)):
        own = [found[r["row_id"], fit] for r in rows]
        np.testing.assert_allclose([r["probability"] for r in own], exact_probabilities(features, labels, strength), atol=0.02)
        assert all(r["prediction"] == float(r["probability"] > threshold) for r in own)
