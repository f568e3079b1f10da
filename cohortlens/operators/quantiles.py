"""Exact and approximate quantiles that scale to very large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a third of all customers would sit in one task. Exact order
statistics are found here in two distributed passes instead:

1. ``percentile_approx`` (a mergeable summary, rank error <= n / accuracy) gives, per
   group and target, a bracket [lo, hi] of values that surely holds the wanted ranks,
   plus the group size n.
2. One scan counts the values below ``lo`` and keeps only the values inside the bracket
   (about 4n / accuracy rows per target); a window ranks those few rows, and the ranks
   k = floor(p (n - 1)) and k + 1 are read off and interpolated linearly.

A bracket that misses its ranks (tiny or tie-heavy groups) is widened to the whole group
and redone, so the result is always exact. Positions are exact fractions
(``Fraction(1, 3)`` gives (n - 1) / 3 without floating error).
"""

from __future__ import annotations

from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

ACCURACY = 10000


def with_scalar_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    The frame becomes a scalar subquery: Spark runs it once as its own small job and
    inlines the value into the projection, so no join and no shuffle of ``df`` is added.
    """
    value = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns])).scalar()
    return df.select("*", value.alias("_scalar_row")).select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.col("_scalar_row").getField(c).alias(c) for c in one_row.columns],
    )


def _frac(p) -> Fraction:
    return p if isinstance(p, Fraction) else Fraction(p).limit_denominator(10**6)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence, by: Sequence[str] = (),
                    accuracy: int = ACCURACY) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group of ``by``.

    Returns one row per group with columns ``by + [n, q0, q1, ...]`` (one q per prob, in
    order); nulls are ignored, repeats count each time. The number of groups must be small
    (their brackets and results, one row per group and target, go through the driver);
    group sizes are unbounded. Two Spark jobs: the summary pass and the rank pass.
    """
    spark = df.sparkSession
    fr = [_frac(p) for p in probs]
    key_cols = list(by) if by else ["_g"]
    v = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not by:
        v = v.withColumn("_g", F.lit(0))
    key_fields = [v.schema[c] for c in key_cols]

    delta = 3.0 / accuracy
    lo_p = [max(0.0, float(p) - delta) for p in fr]
    hi_p = [min(1.0, float(p) + delta) for p in fr]
    stats = v.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_v", hi_p, accuracy).alias("_hi"),
    ).collect()
    targets = {}
    for r in stats:
        key = tuple(r[c] for c in key_cols)
        n = int(r["_n"])
        for j, p in enumerate(fr):
            k0 = (n - 1) * p.numerator // p.denominator
            t = ((n - 1) * p.numerator % p.denominator) / p.denominator
            targets[key + (j,)] = (n, k0, min(k0 + 1, n - 1), float(r["_lo"][j]), float(r["_hi"][j]), t)
    bracket_schema = StructType(key_fields + [
        StructField("j", IntegerType()), StructField("_n", LongType()), StructField("k0", LongType()),
        StructField("k1", LongType()), StructField("lo", DoubleType()), StructField("hi", DoubleType()),
    ])

    def brackets(keys, widen):
        rows = []
        for k in keys:
            n, k0, k1, lo, hi, _ = targets[k]
            if widen:
                lo, hi = float("-inf"), float("inf")
            rows.append((*k, n, k0, k1, lo, hi))
        return spark.createDataFrame(rows, bracket_schema)

    found = {}
    for r in _read_ranks(v, brackets(list(targets), False), key_cols).collect():
        found[tuple(r[c] for c in key_cols) + (r["j"],)] = (r["x0"], r["x1"])
    # Targets whose bracket missed their ranks (tiny or tie-heavy groups): whole group, exact.
    missing = [k for k in targets if k not in found]
    if missing:
        for r in _read_ranks(v, brackets(missing, True), key_cols).collect():
            found[tuple(r[c] for c in key_cols) + (r["j"],)] = (r["x0"], r["x1"])
    out_rows = []
    for r in stats:
        key = tuple(r[c] for c in key_cols)
        qs = []
        for j in range(len(fr)):
            x0, x1 = found[key + (j,)]
            qs.append(x0 + (x1 - x0) * targets[key + (j,)][5])
        out_rows.append((*key, int(r["_n"]), *qs))
    out_schema = StructType(key_fields + [StructField("n", LongType())] + [
        StructField(f"q{j}", DoubleType()) for j in range(len(fr))
    ])
    out = spark.createDataFrame(out_rows, out_schema)
    return out if by else out.drop("_g")


def _read_ranks(v: DataFrame, brackets: DataFrame, key_cols: list[str]) -> DataFrame:
    """Values at ranks k0 and k1 for each bracket that holds them (rows: keys, j, x0, x1).

    One scan: values above the bracket are dropped, values below it collapse into one
    sentinel row (-inf) carrying their count, and values inside collapse to (value, count),
    so a value repeated by a large part of the group is one row. A running count over
    these few rows gives each value's rank range; a rank that lands on the sentinel or past
    the end means the bracket missed, and the target is left out.
    """
    below = float("-inf")
    collapsed = (
        v.join(F.broadcast(brackets), on=key_cols)
        .where(F.col("_v") <= F.col("hi"))
        .withColumn("_w", F.when(F.col("_v") < F.col("lo"), F.lit(below)).otherwise(F.col("_v")))
        .groupBy(*key_cols, "j", "k0", "k1", "_w")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*key_cols, "j").orderBy("_w").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = collapsed.withColumn("_cum", F.sum("_c").over(running))
    first = F.col("_cum") - F.col("_c")
    last = F.col("_cum") - 1

    def at(k):
        return F.max(F.when((first <= F.col(k)) & (last >= F.col(k)) & (F.col("_w") > below), F.col("_w")))

    return (
        ranked.groupBy(*key_cols, "j")
        .agg(at("k0").alias("x0"), at("k1").alias("x1"))
        .where(F.col("x0").isNotNull() & F.col("x1").isNotNull())
    )


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = ACCURACY) -> DataFrame:
    """Rank-bounded estimates (rank error <= n / accuracy) from a mergeable summary."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy).alias("_q"),
    )
    return agg.select(*by, "n", *[F.col("_q")[j].alias(f"q{j}") for j in range(len(probs))])
