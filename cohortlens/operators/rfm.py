"""Customer features: Recency, Frequency, Monetary, ReturnRate, their logs and z-scores.

The features come from one two-level aggregation instead of four per-customer
aggregates joined together: first per (customer, invoice) - which spreads even a customer
holding a tenth of all rows over its many invoices - then per customer, where counting
sale invoices is a plain count of pre-grouped rows (no distinct-aggregate expansion).
The dataset-wide snapshot (latest date + 1 day) is a one-row aggregate broadcast back.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.quantiles import (
    approx_quantiles, exact_quantiles, with_scalar_row,
)
from cohortlens.operators.clean import CLEANED_CTE_SQL

FEATURES = ("recency", "frequency", "monetary", "return_rate")
# Values of |monetary| at or below this are float noise from cancelling lines: set to 0.
MONETARY_EPSILON = 1e-6


def invoice_totals(cleaned: DataFrame) -> DataFrame:
    """Per (customer, invoice): latest time, exact revenue, line count, return lines."""
    return cleaned.groupBy("customer_id", "invoice").agg(
        F.max("invoice_date").alias("last_ts"),
        F.sum("line_revenue").cast("decimal(31,3)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("is_return").cast("long").alias("return_lines"),
    )


def snapshot_of(rows: DataFrame, ts: str) -> DataFrame:
    """One row: the day after the latest ``ts`` of ``rows``, the reference time of Recency."""
    return rows.agg((F.max(ts) + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))


def rfm_from_invoice_totals(totals: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Customer features from per-invoice totals (also used by the streaming job).

    ``snapshot`` (one row, ``_snapshot``) defaults to the day after the latest invoice of
    ``totals``; a caller holding the line rows passes it from them, a plain scan with a
    partial max and no shuffle by key.
    """
    per_customer = totals.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.count_if(F.col("return_lines") == 0).alias("frequency"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.sum("return_lines").alias("return_lines"),
    )
    if snapshot is None:
        snapshot = snapshot_of(totals, "last_ts")
    monetary = F.col("revenue").cast("double")
    return with_scalar_row(per_customer, snapshot).select(
        "customer_id",
        F.timestamp_diff("DAY", F.col("last_ts"), F.col("_snapshot")).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.when(F.abs(monetary) > MONETARY_EPSILON, monetary).otherwise(F.lit(0.0)).alias("monetary"),
        (F.col("return_lines").cast("double") / F.col("lines").cast("double")).alias("return_rate"),
    )


def rfm_features(cleaned: DataFrame) -> DataFrame:
    """Recency (whole days to snapshot), Frequency, Monetary, ReturnRate per customer."""
    return rfm_from_invoice_totals(invoice_totals(cleaned), snapshot_of(cleaned, "invoice_date"))


def rfm_log_features(rfm: DataFrame) -> DataFrame:
    """ln(1+recency), ln(1+frequency), signed ln(1+|monetary|), return_rate."""
    m = F.col("monetary")
    return rfm.select(
        "customer_id",
        F.log1p(F.col("recency").cast("double")).alias("recency_log"),
        F.log1p(F.col("frequency").cast("double")).alias("frequency_log"),
        (F.signum(m) * F.log1p(F.abs(m))).alias("monetary_log"),
        "return_rate",
    )


LOG_COLUMNS = ("recency_log", "frequency_log", "monetary_log", "return_rate")
Z_COLUMNS = ("z_recency", "z_frequency", "z_monetary", "z_return_rate")


def scaled_features(log_features: DataFrame) -> DataFrame:
    """z-scores with population std (divisor n); a constant feature gives z = 0."""
    kept = log_features.where(F.col("recency_log").isNotNull())
    moments = kept.agg(*[
        e for c in LOG_COLUMNS
        for e in (F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_std_{c}"))
    ])
    z = []
    for c, name in zip(LOG_COLUMNS, Z_COLUMNS):
        std = F.col(f"_std_{c}")
        z.append(
            F.when(std == 0, F.lit(0.0))
            .otherwise((F.col(c) - F.col(f"_mean_{c}")) / std)
            .alias(name)
        )
    return with_scalar_row(kept, moments).select("customer_id", *z)


def _long_form(rfm: DataFrame) -> DataFrame:
    """(feature, value) rows, so one pass of a grouped aggregate serves all four features."""
    return rfm.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for c in FEATURES
        ])).alias("kv")
    ).select("kv.feature", "kv.value")


def rfm_describe(rfm: DataFrame, approximate: bool = False) -> DataFrame:
    """count, mean, std (n-1), min, 25%, 50%, 75%, max of each feature, as a stat x feature table."""
    long = _long_form(rfm).where(F.col("value").isNotNull())
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    probs = [Fraction(1, 4), Fraction(1, 2), Fraction(3, 4)]
    if approximate:
        qs = approx_quantiles(long, "value", [float(p) for p in probs], by=["feature"])
    else:
        qs = exact_quantiles(long, "value", probs, by=["feature"])
    wide = moments.join(qs.drop("n"), on="feature").select(
        "feature", "count", "mean", "std", "min",
        F.col("q0").alias("25%"), F.col("q1").alias("50%"), F.col("q2").alias("75%"), "max",
    )
    stats = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    # 4 features x 8 stats: turn the tiny table around so stats are rows.
    long_stats = wide.select(
        "feature",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(s).alias("stat"), F.col(f"`{s}`").alias("v"))
            for i, s in enumerate(stats)
        ])).alias("sv"),
    ).select("feature", "sv.*")
    return (
        long_stats.groupBy("i", "stat").pivot("feature", list(FEATURES)).agg(F.first("v"))
        .orderBy("i").select("stat", *FEATURES)
    )


def population_medians(rfm: DataFrame, approximate: bool = False) -> DataFrame:
    """Medians of recency, frequency and monetary (mean of the two middle values when even)."""
    long = _long_form(rfm).where(F.col("feature") != "return_rate")
    if approximate:
        med = approx_quantiles(long, "value", [0.5], by=["feature"])
    else:
        med = exact_quantiles(long, "value", [Fraction(1, 2)], by=["feature"])
    one = med.groupBy().pivot("feature", ["recency", "frequency", "monetary"]).agg(F.first("q0"))
    return one.select(
        F.col("recency").alias("median_recency"),
        F.col("frequency").alias("median_frequency"),
        F.col("monetary").alias("median_monetary"),
    )


# ---- DuckDB statements ----

RFM_CTE_SQL = f"""{CLEANED_CTE_SQL},
snap AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM cleaned),
rfm AS (
  SELECT customer_id,
         CAST(floor((epoch(snapshot) - epoch(max(invoice_date))) / 86400) AS INTEGER) AS recency,
         count(DISTINCT CASE WHEN is_return = 0 THEN invoice END) AS frequency,
         CASE WHEN abs(CAST(sum(line_revenue) AS DOUBLE)) > 1e-6
              THEN CAST(sum(line_revenue) AS DOUBLE) ELSE 0.0 END AS monetary,
         sum(is_return) / count(*) AS return_rate
  FROM cleaned, snap GROUP BY customer_id, snapshot
),
logs AS (
  SELECT customer_id, ln(1 + recency) AS recency_log, ln(1 + frequency) AS frequency_log,
         sign(monetary) * ln(1 + abs(monetary)) AS monetary_log, return_rate
  FROM rfm
),
med AS (
  SELECT median(recency) AS median_recency, median(frequency) AS median_frequency,
         median(monetary) AS median_monetary FROM rfm
)"""

RFM_FEATURES_SQL = f"WITH {RFM_CTE_SQL}\nSELECT * FROM rfm"
RFM_LOG_FEATURES_SQL = f"WITH {RFM_CTE_SQL}\nSELECT * FROM logs"
POPULATION_MEDIANS_SQL = f"""WITH {RFM_CTE_SQL}
SELECT CAST(median_recency AS DOUBLE) AS median_recency,
       CAST(median_frequency AS DOUBLE) AS median_frequency,
       CAST(median_monetary AS DOUBLE) AS median_monetary FROM med"""
RFM_DESCRIBE_SQL = f"""WITH {RFM_CTE_SQL},
long AS (
  SELECT 'recency' AS feature, CAST(recency AS DOUBLE) AS v FROM rfm
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'monetary', monetary FROM rfm
  UNION ALL SELECT 'return_rate', return_rate FROM rfm
),
s AS (
  SELECT feature, CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
         max(v) AS mx
  FROM long GROUP BY feature
),
stats AS (
  SELECT feature, unnest(['count','mean','std','min','25%','50%','75%','max']) AS stat,
         unnest([c, mean, std, mn, q1, q2, q3, mx]) AS v FROM s
)
SELECT stat,
       max(v) FILTER (WHERE feature = 'recency') AS recency,
       max(v) FILTER (WHERE feature = 'frequency') AS frequency,
       max(v) FILTER (WHERE feature = 'monetary') AS monetary,
       max(v) FILTER (WHERE feature = 'return_rate') AS return_rate
FROM stats GROUP BY stat"""
SCALED_CTE_SQL = f"""{RFM_CTE_SQL},
kept AS (SELECT * FROM logs WHERE recency_log IS NOT NULL),
mom AS (
  SELECT avg(recency_log) ar, stddev_pop(recency_log) sr, avg(frequency_log) af,
         stddev_pop(frequency_log) sf, avg(monetary_log) am, stddev_pop(monetary_log) sm,
         avg(return_rate) aq, stddev_pop(return_rate) sq FROM kept
),
scaled AS (
  SELECT customer_id,
         CASE WHEN sr = 0 THEN 0.0 ELSE (recency_log - ar) / sr END AS z_recency,
         CASE WHEN sf = 0 THEN 0.0 ELSE (frequency_log - af) / sf END AS z_frequency,
         CASE WHEN sm = 0 THEN 0.0 ELSE (monetary_log - am) / sm END AS z_monetary,
         CASE WHEN sq = 0 THEN 0.0 ELSE (return_rate - aq) / sq END AS z_return_rate
  FROM kept, mom
)"""
SCALED_FEATURES_SQL = f"WITH {SCALED_CTE_SQL}\nSELECT * FROM scaled"
