"""Silhouettes of very many customers: bounds for all of them, exact values where they matter.

The points are dealt to the cells of a space-partition tree. A cell is kept as its number of
points, their mean and their variance, for each cluster. The mean distance from a point to the
points of a cell is at least the distance to their mean, and at most the root of that distance
squared plus the variance. Adding this up over all cells bounds every silhouette in one pass
whose cost grows with the points alone. Only customers who may lie closer to another cluster
than to their own are then compared with all points.

The splits of the tree come from a bounded sample. They decide how tight the bounds are, not
whether they hold: counts, means and variances are those of all points.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.rfm import Z_COLUMNS

#: Levels of the tree, and points that its splits are taken from.
LEVELS, SAMPLE = 11, 40_000
#: Customers and points that one task compares with each other.
BLOCK = 16_384
#: Slack for rounding, so that a bound never misses by the last digits.
SLACK = 1e-7


def split_tree(sample: np.ndarray, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of each split of a tree of the given depth; node 1 is the root."""
    axis, at = np.zeros(1 << levels, np.int64), np.zeros(1 << levels)
    parts = {1: sample}
    for node in range(1, 1 << levels):
        x = parts.pop(node)
        if len(x):
            axis[node] = np.ptp(x, axis=0).argmax()
            at[node] = np.median(x[:, axis[node]])
        right = x[:, axis[node]] > at[node]
        parts[2 * node], parts[2 * node + 1] = x[~right], x[right]
    return axis, at


def _leaves(x: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    axis, at = tree
    node = np.ones(len(x), np.int64)
    while len(x) and node[0] < len(axis):
        node = 2 * node + (x[np.arange(len(x)), axis[node]] > at[node])
    return node


def cell_moments(points: DataFrame, cols: Sequence[str] = Z_COLUMNS, levels: int = LEVELS) -> pd.DataFrame:
    """Cluster, number, mean and variance of the points of each cell; one row for each leaf and cluster at most."""
    cols, n = list(cols), points.count()
    share = min(1.0, 1.2 * SAMPLE / max(n, 1))
    sample = np.array([tuple(r) for r in points.select(*cols).sample(False, share, 7).collect()], float).reshape(-1, len(cols))
    tree = split_tree(sample, levels)

    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[cols].to_numpy(float)
            sums = pd.DataFrame(x, columns=cols).assign(leaf=_leaves(x, tree), cluster=batch["cluster"].to_numpy(), n=1, squares=(x * x).sum(1))
            yield sums.groupby(["leaf", "cluster"], as_index=False).sum()[["leaf", "cluster", "n", "squares", *cols]]

    fields = ", ".join(f"`{c}` double" for c in cols)
    cells = points.select("cluster", *cols).mapInPandas(add_up, f"leaf long, cluster int, n long, squares double, {fields}")
    found = cells.groupBy("leaf", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "squares", *cols)]).toPandas()
    means = found[cols].to_numpy(float) / found[["n"]].to_numpy()
    spread = np.maximum(found["squares"] / found["n"] - (means * means).sum(1), 0)
    return pd.DataFrame(means, columns=cols).assign(cluster=found["cluster"], n=found["n"], spread=spread).sort_values("cluster", ignore_index=True)


def _score(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    most = np.maximum(a, b)
    return np.divide(b - a, most, out=np.zeros_like(most), where=most > 0)


def silhouettes_between(points: DataFrame, cells: pd.DataFrame, cols: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """``points`` (customer_id, cluster and features) with the least and greatest value their silhouette can have."""
    cols, clusters = list(cols), np.unique(cells["cluster"])
    mean, n, spread = cells[cols].to_numpy(float), cells["n"].to_numpy(float), cells["spread"].to_numpy(float)
    first = np.searchsorted(cells["cluster"], clusters)
    size = np.add.reduceat(n, first) if len(n) else n

    def bound(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                rows = batch.iloc[start:start + 1024]
                x = rows[cols].to_numpy(float)
                squared = sum((x[:, j, None] - mean[None, :, j]) ** 2 for j in range(len(cols)))
                low, high = (np.add.reduceat(np.sqrt(d) * n, first, axis=1) for d in (squared, squared + spread))
                own, at = np.searchsorted(clusters, rows["cluster"]), np.arange(len(x))
                others = np.maximum(size[own] - 1, 1)
                a_low, a_high = low[at, own] / others, high[at, own] / others
                low, high = low / size, high / size
                low[at, own] = high[at, own] = np.inf
                alone = (size[own] <= 1) | (len(clusters) < 2)
                yield rows.assign(
                    least=np.where(alone, 0, _score(a_high, low.min(1)) - SLACK) if len(clusters) > 1 else 0.0,
                    greatest=np.where(alone, 0, _score(a_low, high.min(1)) + SLACK) if len(clusters) > 1 else 0.0)

    fields = ", ".join(f"`{c}` double" for c in cols)
    return points.select("customer_id", "cluster", *cols).mapInPandas(bound, f"customer_id long, cluster int, {fields}, least double, greatest double")


def _distance_sums(cols: list[str]):
    def run(asked: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("cluster")
        clusters, first, n = np.unique(points["cluster"].to_numpy(), return_index=True, return_counts=True)
        x, y, sums = asked[cols].to_numpy(float), points[cols].to_numpy(float), []
        for start in range(0, len(x), 128) if len(y) else ():
            squared = sum((x[start:start + 128, j, None] - y[None, :, j]) ** 2 for j in range(len(cols)))
            sums.append(np.add.reduceat(np.sqrt(squared), first, axis=1))
        k, m = len(clusters), len(x) if sums else 0
        return pd.DataFrame({
            "customer_id": np.repeat(asked["customer_id"].to_numpy()[:m], k), "own": np.repeat(asked["cluster"].to_numpy()[:m], k),
            "cluster": np.tile(clusters, m), "distance": np.concatenate(sums).ravel() if sums else [], "n": np.tile(n, m)})
    return run


def misplaced(points: DataFrame, cells: pd.DataFrame, cols: Sequence[str] = Z_COLUMNS, block: int = BLOCK) -> DataFrame:
    """Customers with a silhouette below 0: cluster, the nearest other cluster, and the exact silhouette.

    ``points`` holds customer_id, cluster and the features, and is read several times.
    """
    cols = list(cols)
    asked = silhouettes_between(points, cells, cols).where("least < 0").select("customer_id", "cluster", *cols)
    parts = max(1, -(-int(cells["n"].sum()) // block))
    asked_parts = max(1, -(-asked.count() // block))
    at = lambda n: F.pmod(F.xxhash64("customer_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumns({"i": at(asked_parts), "j": every(parts)})
    right = points.select("customer_id", "cluster", *cols).withColumns({"i": every(asked_parts), "j": at(parts)})
    sums = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(
        _distance_sums(cols), "customer_id long, own int, cluster int, distance double, n long")
    mean = F.col("distance") / F.when(F.col("cluster") == F.col("own"), F.nullif(F.col("n") - 1, F.lit(0))).otherwise(F.col("n"))
    other = F.col("cluster") != F.col("own")
    found = (
        sums.groupBy("customer_id", "own", "cluster").agg(F.sum("distance").alias("distance"), F.sum("n").alias("n"))
        .groupBy("customer_id", "own").agg(
            F.max(F.when(~other, mean)).alias("a"), F.min(F.when(other, F.struct(mean.alias("b"), F.col("cluster")))).alias("near"))
    )
    return found.where(F.col("near.b") < F.col("a")).select(
        "customer_id", F.col("own").alias("cluster"), F.col("near.cluster").alias("near_cluster"),
        (F.col("near.b") / F.col("a") - 1).alias("silhouette"))
