"""Rule-based segments, risk flag, priority tiers and segment enrichment.

Per-segment figures (revenue, members, tertile edges) are aggregated to one row per
segment - a handful of labels - and broadcast back to the customers, so attaching them
never shuffles the customer table. Tertile edges use the two-pass exact quantile, which
stays distributed even when one segment holds a third of all customers.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numbers import money_sum, round_half_even
from cohortlens.functions.segments import (
    TIER_1, risk_highlight, segment_rule, tier_from_edges,
)
from cohortlens.operators.quantiles import approx_quantiles, exact_quantiles, with_scalar_row
from cohortlens.operators.rfm import RFM_CTE_SQL

TERTILES = (Fraction(1, 3), Fraction(2, 3))


def rule_segments(rfm: DataFrame, medians: DataFrame) -> DataFrame:
    """Each customer labelled by the segment rule on its own values against the medians."""
    seg = segment_rule(
        F.col("recency"), F.col("frequency"), F.col("monetary"), F.col("return_rate"),
        F.col("median_recency"), F.col("median_frequency"), F.col("median_monetary"),
    )
    return with_scalar_row(rfm, medians).select(
        "customer_id", "recency", "frequency", "monetary", "return_rate", seg.alias("segment")
    )


def risk_flag(rfm: DataFrame) -> DataFrame:
    return rfm.select("customer_id", "return_rate",
                      risk_highlight(F.col("return_rate")).alias("risk_highlight"))


def _edges(df: DataFrame, value: str, by: list[str], approximate: bool) -> DataFrame:
    if approximate:
        return approx_quantiles(df, value, [float(p) for p in TERTILES], by=by)
    return exact_quantiles(df, value, TERTILES, by=by)


def with_priority_tier(segmented: DataFrame, approximate: bool = False) -> DataFrame:
    """``segmented`` with tertile tiers of monetary within each segment; < 3 distinct values -> all tier 1."""
    edges = _edges(segmented, "monetary", ["segment"], approximate)
    distinct = segmented.groupBy("segment").agg(
        F.countDistinct("monetary").alias("_distinct")
    )
    per_segment = edges.join(distinct, on="segment", how="right")
    tier = F.when(F.col("_distinct") < 3, F.lit(TIER_1)).otherwise(
        tier_from_edges(F.col("monetary"), F.col("q0"), F.col("q1"))
    )
    return segmented.join(F.broadcast(per_segment), on="segment", how="left").select(
        *segmented.columns, tier.alias("priority_tier")
    )


def priority_tier(segmented: DataFrame, approximate: bool = False) -> DataFrame:
    """The priority tier of each customer within its segment."""
    return with_priority_tier(segmented, approximate).select("customer_id", "segment", "monetary", "priority_tier")


def enriched_segments(segmented: DataFrame, approximate_tiers: bool = False) -> DataFrame:
    """Customers with segment share, average per customer, grand total, risk flag, tier, scale."""
    per_segment = segmented.groupBy("segment").agg(
        money_sum(F.col("monetary")).alias("_seg_revenue"),
        F.countDistinct("customer_id").alias("_members"),
    )
    total = segmented.agg(money_sum(F.col("monetary")).alias("net_revenue_all"))
    seg = with_scalar_row(per_segment, total).select(
        "segment", "net_revenue_all",
        F.when(F.col("net_revenue_all") == 0, F.lit(None).cast("double")).otherwise(
            round_half_even(F.col("_seg_revenue") / F.col("net_revenue_all") * 100, 1)
        ).alias("revenue_share_pct"),
        round_half_even(F.col("_seg_revenue") / F.col("_members"), 2).alias("avg_per_customer"),
    )
    return (
        with_priority_tier(segmented, approximate_tiers).join(F.broadcast(seg), on="segment", how="left")
        .select(
            "customer_id", "recency", "frequency", "monetary", "return_rate", "segment",
            "net_revenue_all", "revenue_share_pct", "avg_per_customer",
            risk_highlight(F.col("return_rate")).alias("risk_highlight"),
            "priority_tier", F.lit(100).alias("full_scale"),
        )
    )


def segment_counts(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def tier_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("segment", "priority_tier").agg(F.count(F.lit(1)).alias("customers"))


def risk_counts(flags: DataFrame) -> DataFrame:
    return flags.groupBy("risk_highlight").agg(F.count(F.lit(1)).alias("customers"))


def risk_profile(flags: DataFrame) -> DataFrame:
    return flags.groupBy("risk_highlight").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("return_rate").alias("mean_return_rate")
    )


def segment_profile(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
        F.avg("return_rate").alias("mean_return_rate"),
    )


def tier_share(enriched: DataFrame) -> DataFrame:
    """Count of top-priority customers and their share of customers and revenue (unrounded)."""
    top = F.col("priority_tier") == TIER_1
    agg = enriched.agg(
        F.count_if(top).alias("tier1_customers"),
        F.count(F.lit(1)).alias("_all"),
        money_sum(F.when(top, F.col("monetary")).otherwise(F.lit(0.0))).alias("_top_rev"),
        money_sum(F.col("monetary")).alias("_rev"),
    )
    return agg.select(
        "tier1_customers",
        (F.col("tier1_customers") * 100.0 / F.col("_all")).alias("tier1_customer_pct"),
        F.when(F.col("_rev") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_top_rev") * 100.0 / F.col("_rev")).alias("tier1_revenue_pct"),
    )


def scatter_points(segmented: DataFrame) -> DataFrame:
    """Customers with positive monetary value (a log axis cannot show zero or less)."""
    return segmented.where(F.col("monetary") > 0).select(
        "customer_id", "frequency", "monetary", "segment"
    )


# ---- DuckDB statements ----

SEGMENTS_CTE_SQL = f"""{RFM_CTE_SQL},
seg AS (
  SELECT customer_id, recency, frequency, monetary, return_rate,
         CASE WHEN return_rate >= 0.2 THEN 'Sleeping Dogs'
              WHEN monetary >= median_monetary AND frequency >= median_frequency
                   AND recency <= median_recency THEN 'Loyal/Champions'
              WHEN monetary >= median_monetary AND recency > median_recency THEN 'At Risk'
              WHEN monetary < median_monetary AND frequency < median_frequency
                   AND recency <= median_recency THEN 'New Potential'
              ELSE 'Sleeping Dogs' END AS segment
  FROM rfm, med
),
edges AS (
  SELECT segment, count(DISTINCT monetary) AS nd,
         quantile_cont(monetary, 1/3) AS q1, quantile_cont(monetary, 2/3) AS q2
  FROM seg GROUP BY segment
),
tiers AS (
  SELECT customer_id, seg.segment, monetary,
         CASE WHEN nd < 3 THEN 'Tier 1 (Prioritas Utama)'
              WHEN monetary <= q1 THEN 'Tier 3'
              WHEN monetary <= q2 THEN 'Tier 2'
              ELSE 'Tier 1 (Prioritas Utama)' END AS priority_tier
  FROM seg JOIN edges USING (segment)
),
segagg AS (
  SELECT segment, sum(monetary) AS rev, count(DISTINCT customer_id) AS members FROM seg GROUP BY 1
),
tot AS (SELECT sum(monetary) AS net_revenue_all FROM seg),
enriched AS (
  SELECT s.customer_id, s.recency, s.frequency, s.monetary, s.return_rate, s.segment,
         net_revenue_all,
         CASE WHEN net_revenue_all = 0 THEN NULL
              ELSE round_even(a.rev / net_revenue_all * 100 * 10, 0) / 10 END AS revenue_share_pct,
         round_even(a.rev / a.members * 100, 0) / 100 AS avg_per_customer,
         CASE WHEN s.return_rate > 0.15 THEN 'Risiko Tinggi' ELSE 'Normal' END AS risk_highlight,
         t.priority_tier, 100 AS full_scale
  FROM seg s JOIN segagg a USING (segment) JOIN tiers t USING (customer_id), tot
)"""

RULE_SEGMENTS_SQL = f"WITH {SEGMENTS_CTE_SQL}\nSELECT * FROM seg"
RISK_FLAG_SQL = f"""WITH {RFM_CTE_SQL}
SELECT customer_id, return_rate,
       CASE WHEN return_rate > 0.15 THEN 'Risiko Tinggi' ELSE 'Normal' END AS risk_highlight
FROM rfm"""
PRIORITY_TIER_SQL = f"WITH {SEGMENTS_CTE_SQL}\nSELECT * FROM tiers"
ENRICHED_SEGMENTS_SQL = f"WITH {SEGMENTS_CTE_SQL}\nSELECT * FROM enriched"
SEGMENT_COUNTS_SQL = f"WITH {SEGMENTS_CTE_SQL}\nSELECT segment, count(*) AS customers FROM seg GROUP BY 1"
TIER_COUNTS_SQL = f"""WITH {SEGMENTS_CTE_SQL}
SELECT segment, priority_tier, count(*) AS customers FROM enriched GROUP BY 1, 2"""
RISK_COUNTS_SQL = f"""WITH {RFM_CTE_SQL}
SELECT CASE WHEN return_rate > 0.15 THEN 'Risiko Tinggi' ELSE 'Normal' END AS risk_highlight,
       count(*) AS customers FROM rfm GROUP BY 1"""
RISK_PROFILE_SQL = f"""WITH {RFM_CTE_SQL}
SELECT CASE WHEN return_rate > 0.15 THEN 'Risiko Tinggi' ELSE 'Normal' END AS risk_highlight,
       count(*) AS customers, avg(return_rate) AS mean_return_rate FROM rfm GROUP BY 1"""
SEGMENT_PROFILE_SQL = f"""WITH {SEGMENTS_CTE_SQL}
SELECT segment, count(*) AS customers, avg(recency) AS mean_recency,
       avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
       avg(return_rate) AS mean_return_rate FROM seg GROUP BY 1"""
TIER_SHARE_SQL = f"""WITH {SEGMENTS_CTE_SQL}
SELECT count(*) FILTER (WHERE priority_tier = 'Tier 1 (Prioritas Utama)') AS tier1_customers,
       count(*) FILTER (WHERE priority_tier = 'Tier 1 (Prioritas Utama)') * 100.0 / count(*)
         AS tier1_customer_pct,
       CASE WHEN sum(monetary) = 0 THEN NULL ELSE
         coalesce(sum(monetary) FILTER (WHERE priority_tier = 'Tier 1 (Prioritas Utama)'), 0)
         * 100.0 / sum(monetary) END AS tier1_revenue_pct
FROM enriched"""
SCATTER_POINTS_SQL = f"""WITH {SEGMENTS_CTE_SQL}
SELECT customer_id, frequency, monetary, segment FROM seg WHERE monetary > 0"""
