"""Silhouette bounds and misplaced points against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.operators import silhouette_bounds as S
from cohortlens.operators.rfm import Z_COLUMNS
from cohortlens.plans import batch, insights


def by_hand(x, cluster):
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    out = []
    for i, own in enumerate(cluster):
        means = {c: distance[i, cluster == c].sum() / max((cluster == c).sum() - (c == own), 1) for c in np.unique(cluster)}
        a = means.pop(own)
        near = min(means, key=means.get)
        out.append(((means[near] - a) / max(a, means[near]) if (cluster == own).sum() > 1 else 0.0, near))
    return out


@pytest.mark.parametrize("levels", [1, 6])
def test_bounds_hold_and_misplaced_points_are_found(spark, levels):
    rng = np.random.default_rng(levels)
    x = np.concatenate([rng.normal(c, 1, (150, 4)) for c in (0, 1.2, 4)] + [np.full((5, 4), 9.0), np.zeros((20, 4))])
    cluster = np.concatenate([np.repeat([0, 1, 3], 150), np.repeat(3, 5), rng.integers(0, 2, 20)])
    cluster[:1] = 4  # a cluster of one
    rows = [(k, int(c), *map(float, p)) for k, (c, p) in enumerate(zip(cluster, x))]
    points = spark.createDataFrame(rows, "customer_id long, cluster int, " + ", ".join(f"{c} double" for c in Z_COLUMNS))
    want, cells = by_hand(x, cluster), S.cell_moments(points, levels=levels)
    found = S.silhouettes_between(points, cells).collect()
    assert len(found) == len(x) and all(r.least <= want[r.customer_id][0] <= r.greatest for r in found)
    if levels == 6:
        assert np.mean([r.greatest - r.least for r in found]) < 0.15
    got = {r.customer_id: r for r in S.misplaced(points, cells, block=100).collect()}
    assert got.keys() == {k for k, (s, _) in enumerate(want) if s < 0} and got
    assert all(r.silhouette == pytest.approx(want[k][0]) and r.near_cluster == want[k][1] and r.cluster == cluster[k] for k, r in got.items())


def test_misplaced_customers_of_the_fitted_clusters(spark, source_dir):
    z = {r.customer_id: r for r in batch.scaled_features(spark, source_dir).collect()}
    labels = {r.customer_id: r.cluster for r in batch.kmeans_lloyd(spark, source_dir).collect()}
    ids = sorted(labels)
    want = by_hand(np.array([[z[i][c] for c in Z_COLUMNS] for i in ids]), np.array([labels[i] for i in ids]))
    found = {r.customer_id: r.silhouette for r in insights.misplaced_customers(spark, source_dir).collect()}
    assert found == {i: pytest.approx(s) for i, (s, _) in zip(ids, want) if s < 0}
