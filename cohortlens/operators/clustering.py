"""K-means on the scaled customer features, cluster profiles, labels and silhouettes.

* Fixed-centroid assignment is a pure column expression (no join): the k centroids are
  literals, the nearest one is the first minimum of k distances.
* Lloyd iterations run many models at once. Each round is ONE Spark job: every task
  assigns its points for all models with numpy (a few hundred centroids at most) and
  emits per-(model, cluster) partial sums; Spark sums them. Only k x models rows return
  to the driver per round, whatever the number of customers.
* Starts are k-means++ seeds drawn from a bounded uniform sample of the customers.
* Exact silhouettes need every pair. Points are split into blocks, and each pair of blocks is
  one group whose distances are taken once, for both sides and for all clusterings that are
  scored. It emits one row per point with a sum for each cluster - never one row per pair.
* The sampled silhouette scores a bounded uniform sample of customers exactly against
  all customers: work grows linearly with the customer base.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StructField, StructType,
)

from cohortlens.functions.numbers import round_half_even
from cohortlens.functions.segments import segment_rule
from cohortlens.operators.quantiles import with_scalar_row
from cohortlens.operators.rfm import SCALED_CTE_SQL, Z_COLUMNS

# Fixed starting centroids in (z_recency, z_frequency, z_monetary, z_return_rate): a
# recent high-value group, a lapsed low-value group and a heavy-returns group.
FIXED_CENTROIDS = (
    (-0.9, 1.0, 0.9, -0.2),
    (0.8, -0.8, -0.6, -0.3),
    (0.3, -0.5, -1.5, 3.0),
)
MAX_ROUNDS = 300
SAMPLE_SIZE = 4000


# ---------------------------------------------------------------- fixed centroids

def _distance(cols: Sequence[str], c: Sequence[float]) -> Column:
    return F.sqrt(sum((F.col(x) - F.lit(float(v))) * (F.col(x) - F.lit(float(v)))
                      for x, v in zip(cols, c)))


def nearest_centroid(cols: Sequence[str], centroids: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(cluster, distance) of the nearest centroid; exact ties go to the lower number."""
    d = F.array(*[_distance(cols, c) for c in centroids])
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


def assign(scaled: DataFrame, centroids=FIXED_CENTROIDS, cols: Sequence[str] = Z_COLUMNS) -> DataFrame:
    cluster, distance = nearest_centroid(cols, centroids)
    return scaled.select("customer_id", cluster.alias("cluster"), distance.alias("distance"))


def inertia(assigned: DataFrame) -> DataFrame:
    return assigned.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("distance") * F.col("distance")).alias("inertia"),
    )


def lloyd_update(scaled: DataFrame, assigned: DataFrame, centroids=FIXED_CENTROIDS,
                 cols: Sequence[str] = Z_COLUMNS) -> DataFrame:
    """One centroid update: mean of the members; an empty cluster keeps its centroid."""
    spark = scaled.sparkSession
    fixed = spark.createDataFrame(
        [(i, *map(float, c)) for i, c in enumerate(centroids)],
        ["cluster", *[f"_f{j}" for j in range(len(cols))]],
    )
    means = scaled.join(assigned.select("customer_id", "cluster"), on="customer_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"_m{j}") for j, c in enumerate(cols)]
    )
    names = ["c_recency", "c_frequency", "c_monetary", "c_return_rate"]
    return F.broadcast(fixed).join(means, on="cluster", how="left").select(
        F.col("cluster").cast("int"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        *[F.coalesce(F.col(f"_m{j}"), F.col(f"_f{j}")).alias(names[j]) for j in range(len(cols))],
    ).orderBy("cluster")


# ---------------------------------------------------------------- batched Lloyd

_PARTIAL_SCHEMA = StructType([
    StructField("model", IntegerType()),
    StructField("cluster", IntegerType()),
    StructField("n", LongType()),
    StructField("sse", DoubleType()),
    StructField("changed", LongType()),
    *[StructField(f"s{j}", DoubleType()) for j in range(4)],
])


def _nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    lab = d2.argmin(axis=1)
    return lab, d2[np.arange(len(x)), lab]


def _lloyd_partials(models: list[np.ndarray], previous: list[np.ndarray | None], cols: list[str]):
    dims = len(cols)

    def run(batches):
        acc = {}
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            if len(x) == 0:
                continue
            for m, c in enumerate(models):
                lab, d2 = _nearest(x, c)
                changed = 0
                if previous[m] is not None:
                    changed = int((_nearest(x, previous[m])[0] != lab).sum())
                k = len(c)
                n = np.bincount(lab, minlength=k)
                sse = np.bincount(lab, weights=d2, minlength=k)
                sums = np.stack([np.bincount(lab, weights=x[:, j], minlength=k) for j in range(dims)], 1)
                for j in range(k):
                    key = (m, j)
                    row = acc.get(key)
                    add = np.concatenate([[n[j], sse[j], changed if j == 0 else 0], sums[j]])
                    acc[key] = add if row is None else row + add
        if acc:
            keys = sorted(acc)
            vals = np.array([acc[k] for k in keys])
            out = pd.DataFrame({
                "model": [k[0] for k in keys], "cluster": [k[1] for k in keys],
                "n": vals[:, 0].astype("int64"), "sse": vals[:, 1], "changed": vals[:, 2].astype("int64"),
            })
            for j in range(4):
                out[f"s{j}"] = vals[:, 3 + j] if j < dims else 0.0
            yield out

    return run


def lloyd_many(points: DataFrame, starts: list[np.ndarray], cols: Sequence[str] = Z_COLUMNS,
               max_rounds: int = MAX_ROUNDS) -> list[dict]:
    """Run Lloyd's algorithm for every start at once until no assignment changes.

    Returns per model: centroids (k x d), inertia, rounds, converged.
    """
    cols = list(cols)
    x = points.select(*cols)
    models = [np.asarray(s, dtype=np.float64) for s in starts]
    previous: list[np.ndarray | None] = [None] * len(models)
    done = [False] * len(models)
    rounds = [0] * len(models)
    last_sse = [math.inf] * len(models)
    sizes: list[list[int]] = [[0] * len(s) for s in starts]
    for _ in range(max_rounds + 1):
        active = [m for m in range(len(models)) if not done[m]]
        if not active:
            break
        parts = x.mapInPandas(
            _lloyd_partials([models[m] for m in active], [previous[m] for m in active], cols),
            _PARTIAL_SCHEMA,
        ).groupBy("model", "cluster").agg(
            *[F.sum(c).alias(c) for c in ("n", "sse", "changed", "s0", "s1", "s2", "s3")]
        ).collect()
        by_model: dict[int, dict[int, object]] = {}
        for r in parts:
            by_model.setdefault(active[r["model"]], {})[r["cluster"]] = r
        for m in active:
            rows = by_model.get(m, {})
            changed = sum(int(r["changed"]) for r in rows.values())
            last_sse[m] = sum(float(r["sse"]) for r in rows.values())
            sizes[m] = [int(rows[j]["n"]) if j in rows else 0 for j in range(len(models[m]))]
            if previous[m] is not None and changed == 0:
                done[m] = True
                continue
            if rounds[m] >= max_rounds:
                done[m] = True
                continue
            new = models[m].copy()
            for j, r in rows.items():
                if r["n"] > 0:
                    new[j] = [r[f"s{i}"] / r["n"] for i in range(len(cols))]
            previous[m], models[m] = models[m], new
            rounds[m] += 1
    return [
        {"centroids": models[m], "inertia": last_sse[m], "rounds": rounds[m],
         "converged": rounds[m] < max_rounds, "sizes": sizes[m]}
        for m in range(len(models))
    ]


def _start_race(models: Sequence[np.ndarray], seed: int, step: int, cols: Sequence[str]):
    """Per start, the point of a partition that wins a race in which far points run faster."""
    def race(batches):
        task = TaskContext.get()
        rng = np.random.default_rng((seed, step, task.partitionId() if task else 0))
        best: dict[int, tuple[float, list[float]]] = {}
        for batch in batches:
            x = batch[list(cols)].to_numpy(dtype=np.float64)
            if not len(x):
                continue
            for m, centres in enumerate(models):
                far = np.full(len(x), np.inf if len(centres) else 1.0)
                for c in centres:
                    far = np.minimum(far, ((x - c) ** 2).sum(1))
                # The first of exponential clocks rings for each point as often as its rate says.
                clock = rng.exponential(size=len(x)) / np.maximum(far, 1e-300)
                i = int(clock.argmin())
                if m not in best or clock[i] < best[m][0]:
                    best[m] = (float(clock[i]), x[i].tolist())
        yield pd.DataFrame(
            [(m, clock, point) for m, (clock, point) in best.items()], columns=["model", "clock", "point"]
        ).astype({"model": "int32", "clock": "float64"})
    return race


def kmeanspp_starts(points: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int) -> list[np.ndarray]:
    """One k-means++ start per entry of ``ks``, drawn from all points.

    Each job draws the next centre of every start, with a chance in proportion to the squared
    distance from its centres so far; a partition sends one point per start.
    """
    x = points.select(*cols)
    starts = [np.empty((0, len(cols))) for _ in ks]
    for step in range(max(ks, default=0)):
        open_ = [m for m, k in enumerate(ks) if k > step]
        drawn = x.mapInPandas(
            _start_race([starts[m] for m in open_], seed, step, cols), "model int, clock double, point array<double>"
        ).groupBy("model").agg(F.min_by("point", "clock").alias("point")).collect()
        for r in drawn:
            starts[open_[r["model"]]] = np.vstack([starts[open_[r["model"]]], r["point"]])
    return starts


def kmeans_fit(points: DataFrame, ks: Sequence[int], restarts: int = 10, seed: int = 42,
               cols: Sequence[str] = Z_COLUMNS, max_rounds: int = MAX_ROUNDS) -> dict[int, list[dict]]:
    """k-means++ starts (``restarts`` per k) refined together; all fits per k, best first."""
    owners = [k for k in ks for _ in range(restarts)]
    starts = kmeanspp_starts(points, cols, owners, seed)
    fits = lloyd_many(points, starts, cols, max_rounds)
    out: dict[int, list[dict]] = {}
    for k, f in zip(owners, fits):
        out.setdefault(k, []).append(f)
    for k in out:
        out[k].sort(key=lambda f: f["inertia"])
    return out


# ---------------------------------------------------------------- profiles, labels

def cluster_profile(assigned: DataFrame, rfm: DataFrame) -> DataFrame:
    """Per non-empty cluster: means of the unscaled features rounded to 2 (half to even), size."""
    joined = assigned.select("customer_id", "cluster").join(rfm, on="customer_id")
    return joined.groupBy("cluster").agg(
        round_half_even(F.avg("recency"), 2).alias("recency"),
        round_half_even(F.avg("frequency"), 2).alias("frequency"),
        round_half_even(F.avg("monetary"), 2).alias("monetary"),
        round_half_even(F.avg("return_rate"), 2).alias("return_rate"),
        F.count(F.lit(1)).alias("customers"),
    )


def cluster_labels(profile: DataFrame, medians: DataFrame) -> DataFrame:
    """The segment rule applied to each cluster's rounded means against the medians."""
    seg = segment_rule(
        F.col("recency"), F.col("frequency"), F.col("monetary"), F.col("return_rate"),
        F.col("median_recency"), F.col("median_frequency"), F.col("median_monetary"),
    )
    return with_scalar_row(profile, medians).select(
        "cluster", "recency", "frequency", "monetary", "return_rate", "customers", seg.alias("segment")
    )


def problem_clusters(assigned: DataFrame, rfm: DataFrame) -> DataFrame:
    """Clusters losing revenue (negative total) or returning a lot (mean return rate >= 0.20)."""
    joined = assigned.select("customer_id", "cluster").join(rfm, on="customer_id")
    per = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("return_rate").alias("mean_return_rate"),
        F.sum("monetary").alias("total_monetary"),
    )
    return per.where((F.col("total_monetary") < 0) | (F.col("mean_return_rate") >= 0.20))


# ---------------------------------------------------------------- silhouettes

def _silhouette_from_sums(sums: DataFrame, key: str) -> DataFrame:
    """Per point: s from per-(point, cluster) distance sums and cluster sizes."""
    own = F.col("cluster") == F.col("own")
    per_point = sums.groupBy(key, "own").agg(
        F.max(F.when(own, F.col("dist"))).alias("_a_sum"),
        F.max(F.when(own, F.col("cnt"))).alias("_a_cnt"),
        F.min(F.when(~own & (F.col("cnt") > 0), F.col("dist") / F.col("cnt"))).alias("b"),
    )
    a = F.col("_a_sum") / (F.col("_a_cnt") - 1)
    s = (
        F.when(F.col("_a_cnt") <= 1, F.lit(0.0))
        .when(F.col("b").isNull(), F.lit(None).cast("double"))
        .when((a == 0) & (F.col("b") == 0), F.lit(0.0))
        .otherwise((F.col("b") - a) / F.greatest(a, F.col("b")))
    )
    return per_point.select(key, "own", s.alias("s"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all points of ``a`` to all of ``b``, one dimension after the other."""
    return np.sqrt(sum((a[:, j, None] - b[None, :, j]) ** 2 for j in range(a.shape[1])))


#: Points of a block, blocks that many points are split into at least, and points worth a block of their own.
BLOCK_ROWS, LEAST_BLOCKS, LEAST_BLOCK_ROWS = 65_536, 16, 2048
#: Points whose distances are held at a time; such a tile stays in the cache of a core.
TILE = 64, 1024


class _Block:
    """Points sorted by their clusters, so that those of one cluster stand together in every clustering."""

    def __init__(self, points: pd.DataFrame, cols: list[str], clusterings: list[str], ks: list[int]):
        self.points = points = points.sort_values(clusterings)
        self.x = points[cols].to_numpy(np.float64)
        # Column of the sums that each clustering adds a point to.
        column = points[clusterings].to_numpy(np.int64) + np.cumsum([0, *ks[:-1]])
        self.first = np.flatnonzero(np.append(True, (column[1:] != column[:-1]).any(1)))[:len(column)]
        self.columns = column[self.first]
        self.sums = np.zeros((sum(ks), len(points)))

    def runs(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where points of other clusters begin from ``start`` to ``end``, counted from there, and their columns."""
        a, b = np.searchsorted(self.first, [start, end - 1], "right")
        return np.append(0, self.first[a:b] - start), self.columns[a - 1:b]


def _add_distances(left: _Block, right: _Block) -> None:
    """Add the distances of all points of ``left`` and ``right`` to the sums of both; of one block, to its own once.

    Squared distances come from one matrix product. Its rounding error is taken off, so equal
    points have a distance of 0.
    """
    squares = [(x * x).sum(1) for x in (left.x, right.x)]
    slack = 1e-14 * (squares[0].max() + squares[1].max())
    rows = np.column_stack([-2 * left.x, squares[0] - slack, np.ones(len(left.x))])
    against = np.column_stack([right.x, np.ones(len(right.x)), squares[1]]).T
    for start in range(0, len(right.x), TILE[1]):
        end = min(start + TILE[1], len(right.x))
        part = np.ascontiguousarray(against[:, start:end])
        first, columns = right.runs(start, end)
        inside = np.zeros((len(first), len(left.sums)))
        np.put_along_axis(inside, columns, 1, axis=1)
        for top in range(0, len(left.x), TILE[0]):
            d = rows[top:top + TILE[0]] @ part
            np.sqrt(np.maximum(d, 0, out=d), out=d)
            left.sums[:, top:top + len(d)] += (np.add.reduceat(d, first, axis=1) @ inside).T
            if left is not right:
                begins, columns = left.runs(top, top + len(d))
                for a, b, column in zip(begins, [*begins[1:], len(d)], columns):
                    right.sums[column, start:end] += d[a:b].sum(0)


def _pair_sums(cols: list[str], clusterings: list[str], ks: list[int]):
    def run(pair: tuple[int, int], points: pd.DataFrame) -> pd.DataFrame:
        blocks = [_Block(points[points["_block"] == b], cols, clusterings, ks) for b in sorted(set(pair))]
        if all(len(x.x) for x in blocks):
            _add_distances(blocks[0], blocks[-1])
        return pd.concat([
            pd.concat([x.points[["customer_id", *clusterings]].reset_index(drop=True),
                       pd.DataFrame(x.sums.T, columns=[f"_d{j}" for j in range(len(x.sums))])], axis=1)
            for x in blocks
        ])
    return run


def exact_silhouettes(points: DataFrame, clusterings: dict[str, int], cols: Sequence[str] = Z_COLUMNS,
                      block_rows: int = BLOCK_ROWS) -> dict[str, tuple[int, int, float | None]]:
    """Customers, non-empty clusters and exact mean Euclidean silhouette of each clustering.

    ``points`` holds customer_id, the feature columns, and for each clustering a column of
    cluster numbers below the given k. All clusterings share one pass over the pairs.
    """
    cols, names, ks = list(cols), list(clusterings), list(clusterings.values())
    found = points.agg(F.count(F.lit(1)), *[F.count_if(F.col(c) == j) for c, k in clusterings.items() for j in range(k)]).first()
    n, sizes = found[0], np.split(np.array(found[1:]), np.cumsum(ks)[:-1])
    blocks = max(1, math.ceil(n / block_rows), min(LEAST_BLOCKS, math.ceil(n / LEAST_BLOCK_ROWS)))
    # Each point goes to the pairs of its block with every block, itself included.
    own, other = F.col("_block"), F.col("_other")
    pairs = (
        points.select("customer_id", *[F.col(c).cast("int").alias(c) for c in names], *cols)
        .withColumn("_block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumns({"_low": F.least(own, other), "_high": F.greatest(own, other)})
        .repartition(blocks * (blocks + 1) // 2, "_low", "_high")
    )
    schema = StructType([
        StructField("customer_id", LongType()), *[StructField(c, IntegerType()) for c in names],
        *[StructField(f"_d{j}", DoubleType()) for j in range(sum(ks))],
    ])
    sums = pairs.groupBy("_low", "_high").applyInPandas(_pair_sums(cols, names, ks), schema).groupBy("customer_id", *names).agg(
        *[F.sum(f"_d{j}").alias(f"_d{j}") for j in range(sum(ks))])
    scores = [_silhouette(F.col(c), [F.col(f"_d{j + at}") for j in range(k)], size.tolist())
              for c, k, at, size in zip(names, ks, np.cumsum([0, *ks[:-1]]).tolist(), sizes)]
    means = sums.agg(*[F.avg(s) for s in scores]).first()
    filled = [int((size > 0).sum()) for size in sizes]
    return {c: (n, k, s if k > 1 else None) for c, k, s in zip(names, filled, means)}


def _silhouette(own: Column, sums: list[Column], sizes: list[int]) -> Column:
    """Silhouette of a point of cluster ``own`` from its summed distances to each cluster."""
    size = F.get(F.array(*[F.lit(n) for n in sizes]), own)
    a = F.get(F.array(*sums), own) / F.nullif(size - 1, F.lit(0))
    b = F.array_min(F.array(*[F.when(own != j, d / n) if n else F.lit(None).cast("double") for j, (d, n) in enumerate(zip(sums, sizes))]))
    return (
        F.when(size <= 1, F.lit(0.0)).when((a == 0) & (b == 0), F.lit(0.0))
        .when(b.isNotNull(), (b - a) / F.greatest(a, b))
    )


def silhouette_exact(labelled: DataFrame, k: int, cols: Sequence[str] = Z_COLUMNS,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact mean Euclidean silhouette over all pairs.

    ``labelled`` holds customer_id, cluster (0..k-1) and the feature columns.
    """
    found = exact_silhouettes(labelled, {"cluster": k}, cols, block_rows)["cluster"]
    return labelled.sparkSession.createDataFrame([found], "customers long, clusters int, silhouette double")


_SAMPLE_SUM_SCHEMA = StructType([
    StructField("model", IntegerType()),
    StructField("idx", LongType()),
    StructField("cluster", IntegerType()),
    StructField("dist", DoubleType()),
    StructField("cnt", LongType()),
])


def _sample_sums(sample_x: np.ndarray, cols: list[str], centroid_models: list[np.ndarray]):
    """Per partition: distance sums from every sampled point to the partition's points, by cluster."""
    def run(batches):
        sums = [np.zeros((len(sample_x), len(c))) for c in centroid_models]
        counts = [np.zeros(len(c), np.int64) for c in centroid_models]
        for pdf in batches:
            x = pdf[cols].to_numpy(np.float64)
            members = [np.eye(len(c))[_nearest(x, c)[0]] for c in centroid_models]
            for m, inside in enumerate(members):
                counts[m] += inside.sum(0).astype(np.int64)
            for lo in range(0, len(sample_x) if len(x) else 0, 128):
                d = _distances(sample_x[lo:lo + 128], x)
                for m, inside in enumerate(members):
                    sums[m][lo:lo + 128] += d @ inside
        for m, total in enumerate(sums):
            k = total.shape[1]
            yield pd.DataFrame({
                "model": np.int32(m),
                "idx": np.repeat(np.arange(len(sample_x), dtype=np.int64), k),
                "cluster": np.tile(np.arange(k, dtype=np.int32), len(sample_x)),
                "dist": total.reshape(-1),
                "cnt": np.tile(counts[m], len(sample_x)),
            })
    return run


def sampled_silhouette_many(points: DataFrame, centroid_models: list[np.ndarray], cols: Sequence[str] = Z_COLUMNS,
                            size: int = SAMPLE_SIZE, seed: int = 42) -> list[float | None]:
    """Silhouette estimates for several nearest-centroid clusterings, one sample and one pass.

    Each sampled customer is scored exactly against every customer; the estimate is the
    mean over the sample (standard error at most about 0.5 / sqrt(size)). Only the
    bounded sample is shipped to the tasks.
    """
    cols = list(cols)
    centroid_models = [np.asarray(c, np.float64) for c in centroid_models]
    n = points.count()
    fraction = min(1.0, 1.2 * size / max(n, 1))
    sample = np.array([[float(r[c]) for c in cols]
                       for r in points.select(*cols).sample(False, fraction, seed).collect()])
    if len(sample) == 0:
        return [None] * len(centroid_models)
    sample_labels = [_nearest(sample, c)[0] for c in centroid_models]
    sums = points.select(*cols).mapInPandas(
        _sample_sums(sample, cols, centroid_models), _SAMPLE_SUM_SCHEMA
    ).groupBy("model", "idx", "cluster").agg(F.sum("dist").alias("dist"), F.sum("cnt").alias("cnt"))
    own = points.sparkSession.createDataFrame(
        [(m, i, int(lab[i])) for m, lab in enumerate(sample_labels) for i in range(len(sample))],
        "model int, idx long, own int",
    )
    keyed = sums.join(F.broadcast(own), on=["model", "idx"]).withColumn(
        "key", F.col("model").cast("long") * F.lit(1 << 32) + F.col("idx")
    )
    scores = _silhouette_from_sums(keyed, "key")
    means = scores.groupBy(F.shiftright(F.col("key"), 32).cast("int").alias("model")).agg(
        F.avg("s").alias("s")
    ).collect()
    got = {r["model"]: r["s"] for r in means}
    return [got.get(m) for m in range(len(centroid_models))]


def sampled_silhouette(labelled: DataFrame, centroids: Sequence[Sequence[float]], cols: Sequence[str] = Z_COLUMNS,
                       size: int = SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """Estimated mean silhouette of the nearest-centroid clustering (absolute error ~0.02)."""
    est = sampled_silhouette_many(labelled, [np.asarray(centroids, np.float64)], cols, size, seed)[0]
    spark = labelled.sparkSession
    sizes = labelled.agg(
        F.count(F.lit(1)).alias("customers"),
        F.countDistinct("cluster").cast("int").alias("clusters"),
    )
    value = spark.createDataFrame([(est,)], "_s double")
    return with_scalar_row(sizes, value).select(
        "customers", "clusters",
        F.when(F.col("clusters") < 2, F.lit(None).cast("double")).otherwise(F.col("_s"))
        .alias("silhouette_estimate"),
    )


# ---------------------------------------------------------------- DuckDB statements

def _nearest_sql(centroids) -> str:
    dists = [
        "sqrt(" + " + ".join(f"({z} - ({float(v)}))^2" for z, v in zip(Z_COLUMNS, c)) + ")"
        for c in centroids
    ]
    arr = "[" + ", ".join(dists) + "]"
    return (f"CAST(list_position({arr}, list_min({arr})) - 1 AS INTEGER) AS cluster, "
            f"list_min({arr}) AS distance")


ASSIGN_CTE_SQL = f"""{SCALED_CTE_SQL},
assigned AS (SELECT customer_id, {_nearest_sql(FIXED_CENTROIDS)} FROM scaled),
members AS (SELECT * FROM assigned JOIN rfm USING (customer_id))"""

FIXED_CENTROID_ASSIGN_SQL = f"WITH {ASSIGN_CTE_SQL}\nSELECT * FROM assigned"
FIXED_CENTROID_INERTIA_SQL = f"""WITH {ASSIGN_CTE_SQL}
SELECT count(*) AS customers, sum(distance * distance) AS inertia FROM assigned"""
LLOYD_STEP_SQL = f"""WITH {ASSIGN_CTE_SQL},
fixed AS (SELECT * FROM (VALUES {", ".join(
    f"({i}, {', '.join(str(float(v)) for v in c)})" for i, c in enumerate(FIXED_CENTROIDS))})
          t(cluster, f0, f1, f2, f3)),
means AS (
  SELECT cluster, count(*) AS n, avg(z_recency) m0, avg(z_frequency) m1, avg(z_monetary) m2,
         avg(z_return_rate) m3
  FROM assigned JOIN scaled USING (customer_id) GROUP BY cluster
)
SELECT CAST(f.cluster AS INTEGER) AS cluster, coalesce(n, 0) AS customers,
       coalesce(m0, f0) AS c_recency, coalesce(m1, f1) AS c_frequency,
       coalesce(m2, f2) AS c_monetary, coalesce(m3, f3) AS c_return_rate
FROM fixed f LEFT JOIN means USING (cluster)"""
CLUSTER_PROFILE_CTE_SQL = f"""{ASSIGN_CTE_SQL},
profile AS (
  SELECT cluster, round_even(avg(recency) * 100, 0) / 100 AS recency,
         round_even(avg(frequency) * 100, 0) / 100 AS frequency,
         round_even(avg(monetary) * 100, 0) / 100 AS monetary,
         round_even(avg(return_rate) * 100, 0) / 100 AS return_rate,
         count(*) AS customers
  FROM members GROUP BY cluster
)"""
CLUSTER_PROFILE_SQL = f"WITH {CLUSTER_PROFILE_CTE_SQL}\nSELECT * FROM profile"
CLUSTER_LABELS_SQL = f"""WITH {CLUSTER_PROFILE_CTE_SQL}
SELECT profile.*,
       CASE WHEN return_rate >= 0.2 THEN 'Sleeping Dogs'
            WHEN monetary >= median_monetary AND frequency >= median_frequency
                 AND recency <= median_recency THEN 'Loyal/Champions'
            WHEN monetary >= median_monetary AND recency > median_recency THEN 'At Risk'
            WHEN monetary < median_monetary AND frequency < median_frequency
                 AND recency <= median_recency THEN 'New Potential'
            ELSE 'Sleeping Dogs' END AS segment
FROM profile, med"""
PROBLEM_CLUSTERS_SQL = f"""WITH {ASSIGN_CTE_SQL}
SELECT cluster, count(*) AS customers, avg(return_rate) AS mean_return_rate,
       sum(monetary) AS total_monetary
FROM members GROUP BY cluster
HAVING sum(monetary) < 0 OR avg(return_rate) >= 0.2"""
SILHOUETTE_EXACT_SQL = f"""WITH {ASSIGN_CTE_SQL},
pts AS (SELECT * FROM assigned JOIN scaled USING (customer_id)),
sizes AS (SELECT cluster, count(*) AS n FROM pts GROUP BY cluster),
pair AS (
  SELECT p.customer_id, p.cluster AS own, q.cluster,
         sum(sqrt((p.z_recency - q.z_recency)^2 + (p.z_frequency - q.z_frequency)^2
                  + (p.z_monetary - q.z_monetary)^2 + (p.z_return_rate - q.z_return_rate)^2)) AS d
  FROM pts p, pts q GROUP BY 1, 2, 3
),
ab AS (
  SELECT pair.customer_id, own,
         max(CASE WHEN pair.cluster = own THEN d / nullif(s.n - 1, 0) END) AS a,
         max(CASE WHEN pair.cluster = own THEN s.n END) AS n_own,
         min(CASE WHEN pair.cluster <> own THEN d / s.n END) AS b
  FROM pair JOIN sizes s ON s.cluster = pair.cluster GROUP BY 1, 2
),
sc AS (
  SELECT CASE WHEN n_own <= 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
              ELSE (b - a) / greatest(a, b) END AS s FROM ab
)
SELECT (SELECT count(*) FROM pts) AS customers, (SELECT CAST(count(*) AS INTEGER) FROM sizes) AS clusters,
       CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE avg(s) END AS silhouette
FROM sc"""
