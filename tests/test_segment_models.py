"""Segments by other distances, on held-out customers and in later periods."""

from itertools import combinations

import numpy as np
import pytest
from quarry.plans import segment_models as sm
from quarry.plans.segmentation import FEATURES


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(4)
    middles = np.array([[10, 10, 5], [80, 20, 10], [50, 90, 60]])
    return np.vstack([m + rng.normal(0, 6, (40, 3)) for m in middles] + [np.zeros((1, 3))])


@pytest.fixture(scope="module")
def points(spark, values):
    return spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(values)], ["customer_id", *FEATURES]).cache()


def plain(metric, a, b):
    gaps = np.abs(a - b)
    if metric == "cosine":
        norms = np.linalg.norm(a) * np.linalg.norm(b)
        return 1 - a @ b / norms if norms else 1
    return {"euclidean": np.sqrt((gaps**2).sum()), "manhattan": gaps.sum(), "chebyshev": gaps.max()}[metric]


def test_each_distance_keeps_its_laws(points, values):
    rows = {r[0]: r[1:] for r in sm.compare_distances(points, 3, 4, 1)}
    own = {}
    for metric, (centres, sizes, wcss, converged, agreement) in rows.items():
        each = np.array([[plain(metric, v, np.array(c)) for c in centres] for v in values])
        own[metric] = each.argmin(axis=1)
        assert sizes == np.bincount(own[metric], minlength=len(centres)).tolist()
        assert wcss == pytest.approx((each.min(axis=1) ** 2).sum())
        means = [values[own[metric] == i].mean(axis=0) for i in range(len(centres))]
        assert converged == np.allclose(means, centres, atol=1e-6)
        pairs = list(combinations(range(len(values)), 2))
        alike = [(own[metric][a] == own[metric][b]) == (own["euclidean"][a] == own["euclidean"][b]) for a, b in pairs]
        assert agreement == pytest.approx(np.mean(alike))
    assert rows["euclidean"][3] and rows["euclidean"][4] == 1
