"""Customers as they stood at the end of each past month.

A customer's totals change only in months with invoice lines of its own, so they are added up
once along its active months. Each total then holds until the next one, and is repeated only
for the months it holds for, with the snapshot of that month. Medians and tier edges of all
months come from one grouped pass each. No month is a job of its own.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numbers import money_sum
from cohortlens.functions.segments import TIER_1, segment_rule, tier_from_edges
from cohortlens.operators.clean import CLEANED_CTE_SQL
from cohortlens.operators.cohort import month_start
from cohortlens.operators.quantiles import exact_quantiles, with_scalar_row
from cohortlens.operators.rfm import MONETARY_EPSILON
from cohortlens.operators.segments import TERTILES

NEW = "New"
#: Months after a campaign month whose purchases count as its outcome.
OUTCOME_MONTHS = 12


def customer_months(cleaned: DataFrame) -> DataFrame:
    """Totals of each customer and calendar month with lines; an invoice counts in its first month."""
    invoices = cleaned.where("invoice_date IS NOT NULL").groupBy(
        "customer_id", "invoice", month_start(F.col("invoice_date")).alias("month")
    ).agg(F.max("invoice_date").alias("last_ts"), F.sum("line_revenue").cast("decimal(31,3)").alias("revenue"),
          F.count(F.lit(1)).alias("lines"), F.sum("is_return").alias("return_lines"))
    first = F.min("month").over(Window.partitionBy("customer_id", "invoice"))
    return invoices.withColumn("first_month", first).groupBy("customer_id", "month").agg(
        F.max("last_ts").alias("last_ts"), F.sum("revenue").cast("decimal(31,3)").alias("revenue"),
        F.sum("lines").alias("lines"), F.sum("return_lines").alias("return_lines"),
        F.count_if(F.col("return_lines") == 0).alias("sale_invoices"),
        F.count_if((F.col("return_lines") == 0) & (F.col("first_month") == F.col("month"))).alias("new_invoices"))


def _calendar(months: DataFrame) -> DataFrame:
    """One row: all months that hold lines, each with the day after its latest line so far."""
    latest = F.max("last_ts").over(Window.orderBy("month")) + F.expr("INTERVAL 1 DAY")
    # One row for each calendar month, so a single task orders them.
    return months.groupBy("month").agg(F.max("last_ts").alias("last_ts")).select("month", latest.alias("snapshot")).agg(
        F.array_sort(F.collect_list(F.struct("month", "snapshot"))).alias("calendar"))


def features_by_month(months: DataFrame) -> DataFrame:
    """Customer features as of the end of every month, from ``customer_months``."""
    own = Window.partitionBy("customer_id").orderBy("month")
    total = {c: F.sum(c).over(own).alias(c) for c in ("revenue", "lines", "return_lines", "new_invoices")}
    held = months.select("customer_id", "month", "last_ts", *total.values(), F.lead("month").over(own).alias("until"))
    holds = lambda x: (x.month >= F.col("month")) & (F.col("until").isNull() | (x.month < F.col("until")))
    monetary = F.col("revenue").cast("double")
    return with_scalar_row(held, _calendar(months)).select(
        "customer_id", "last_ts", "revenue", "lines", "return_lines", "new_invoices", F.explode(F.filter("calendar", holds)).alias("at")
    ).select(
        F.col("at.month").alias("month"), "customer_id",
        F.timestamp_diff("DAY", F.col("last_ts"), F.col("at.snapshot")).cast("int").alias("recency"),
        F.col("new_invoices").alias("frequency"),
        F.when(F.abs(monetary) > MONETARY_EPSILON, monetary).otherwise(0.0).alias("monetary"),
        (F.col("return_lines").cast("double") / F.col("lines")).alias("return_rate"),
    )


def segments_by_month(features: DataFrame) -> DataFrame:
    """``features`` with the segment of each customer by the medians of the month."""
    names = ("recency", "frequency", "monetary")
    values = features.select("month", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names])).alias("x")).select("month", "x.*")
    medians = exact_quantiles(values, "value", [Fraction(1, 2)], by=["month", "feature"]).groupBy("month").agg(
        *[F.max(F.when(F.col("feature") == c, F.col("q0"))).alias(f"median_{c}") for c in names])
    segment = segment_rule(*[F.col(c) for c in (*names, "return_rate")], *[F.col(f"median_{c}") for c in names])
    return features.join(F.broadcast(medians), "month").select(*features.columns, segment.alias("segment"))


def segment_migration(segmented: DataFrame) -> DataFrame:
    """Customers and their value by segment and by the segment of the month before."""
    before = F.lag("segment", 1, NEW).over(Window.partitionBy("customer_id").orderBy("month"))
    return segmented.withColumn("segment_before", before).groupBy(
        "month", "segment_before", F.col("segment").alias("segment_after")
    ).agg(F.count(F.lit(1)).alias("customers"), money_sum(F.col("monetary")).alias("monetary"))


def _tiers(segmented: DataFrame) -> Column:
    return F.when(F.col("n_values") < 3, TIER_1).otherwise(tier_from_edges(F.col("monetary"), F.col("q0"), F.col("q1")))


def campaign_backtest(segmented: DataFrame, months: DataFrame) -> DataFrame:
    """What the customers of each tier bought in the year after each month that a year follows."""
    last = months.agg(F.max("month").alias("last_month"))
    past = with_scalar_row(segmented, last).where(F.add_months("month", OUTCOME_MONTHS) <= F.col("last_month")).drop("last_month")
    group = ["month", "segment"]
    edges = exact_quantiles(past, "monetary", TERTILES, by=group).join(
        past.groupBy(*group).agg(F.countDistinct("monetary").alias("n_values")), group)
    tiered = past.join(F.broadcast(edges), group).select("customer_id", *group, _tiers(past).alias("priority_tier"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(OUTCOME_MONTHS)))
    later = months.select("customer_id", "month", "revenue", "sale_invoices", ahead.alias("back")).groupBy(
        "customer_id", F.add_months("month", -F.col("back")).alias("month")
    ).agg(F.sum("revenue").alias("revenue"), F.sum("sale_invoices").alias("sales"))
    return tiered.join(later, ["customer_id", "month"], "left").groupBy(*group, "priority_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("sales") > 0).alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(31,3)").alias("next_revenue"))


# ---- DuckDB statements ----

SEGMENTS_BY_MONTH_CTE_SQL = f"""{CLEANED_CTE_SQL},
months AS (SELECT DISTINCT CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM cleaned WHERE invoice_date IS NOT NULL),
known AS (SELECT month, cleaned.* FROM months JOIN cleaned ON invoice_date < month + INTERVAL 1 MONTH),
snaps AS (SELECT month, max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM known GROUP BY month),
features AS (
  SELECT month, customer_id, floor((epoch(snapshot) - epoch(max(invoice_date))) / 86400) AS recency,
         count(DISTINCT CASE WHEN is_return = 0 THEN invoice END) AS frequency,
         CASE WHEN abs(CAST(sum(line_revenue) AS DOUBLE)) > 1e-6 THEN CAST(sum(line_revenue) AS DOUBLE) ELSE 0.0 END AS monetary,
         sum(is_return) / count(*) AS return_rate
  FROM known JOIN snaps USING (month) GROUP BY month, customer_id, snapshot
),
medians AS (SELECT month, median(recency) AS r, median(frequency) AS f, median(monetary) AS m FROM features GROUP BY month),
segmented AS (
  SELECT features.*, CASE WHEN return_rate >= 0.2 THEN 'Sleeping Dogs'
              WHEN monetary >= m AND frequency >= f AND recency <= r THEN 'Loyal/Champions'
              WHEN monetary >= m AND recency > r THEN 'At Risk'
              WHEN monetary < m AND frequency < f AND recency <= r THEN 'New Potential'
              ELSE 'Sleeping Dogs' END AS segment
  FROM features JOIN medians USING (month)
)"""

SEGMENT_MIGRATION_SQL = f"""WITH {SEGMENTS_BY_MONTH_CTE_SQL},
steps AS (SELECT *, coalesce(lag(segment) OVER (PARTITION BY customer_id ORDER BY month), 'New') AS segment_before FROM segmented)
SELECT month, segment_before, segment AS segment_after, count(*) AS customers, sum(monetary) AS monetary FROM steps GROUP BY ALL"""

CAMPAIGN_BACKTEST_SQL = f"""WITH {SEGMENTS_BY_MONTH_CTE_SQL},
past AS (SELECT * FROM segmented WHERE month + INTERVAL 12 MONTH <= (SELECT max(month) FROM months)),
edges AS (
  SELECT month, segment, count(DISTINCT monetary) AS n_values, quantile_cont(monetary, 1/3) AS q1, quantile_cont(monetary, 2/3) AS q2
  FROM past GROUP BY month, segment
),
tiered AS (
  SELECT month, segment, customer_id, CASE WHEN n_values < 3 THEN 'Tier 1 (Prioritas Utama)' WHEN monetary <= q1 THEN 'Tier 3'
              WHEN monetary <= q2 THEN 'Tier 2' ELSE 'Tier 1 (Prioritas Utama)' END AS priority_tier
  FROM past JOIN edges USING (month, segment)
),
outcome AS (
  SELECT t.month, t.customer_id, sum(line_revenue) AS revenue, bool_or(is_return = 0) AS bought
  FROM tiered t JOIN cleaned c ON c.customer_id = t.customer_id
   AND invoice_date >= t.month + INTERVAL 1 MONTH AND invoice_date < t.month + INTERVAL 13 MONTH
  GROUP BY ALL
)
SELECT month, segment, priority_tier, count(*) AS customers, count(*) FILTER (WHERE bought) AS buyers,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(31,3)) AS next_revenue
FROM tiered LEFT JOIN outcome USING (month, customer_id) GROUP BY ALL"""


# ---------------------------------------------------------------- what later loads restate


def cohort_history(changes: DataFrame, load_days: DataFrame) -> DataFrame:
    """Each cohort's customers, first-month returners and revenue as they stood after every load day.

    ``changes`` holds the cohort rows that each load restated: _batch, customer_id,
    activity_month, cohort_month, monthly_revenue and cohort_index. A restated row takes its old
    figures out of the old cohort and puts the new ones into the new, so the table after any
    day is a running sum of these differences. ``load_days`` has one row for each day (``day``).
    """
    figures = lambda x: F.struct(
        x["cohort_month"].alias("cohort_month"), (x["cohort_index"] == 0).cast("long").alias("customers"),
        (x["cohort_index"] == 1).cast("long").alias("returned_m1"), x["monthly_revenue"].alias("revenue"))
    row = F.struct("cohort_month", "cohort_index", "monthly_revenue")
    own = Window.partitionBy("customer_id", "activity_month").orderBy("_batch")
    sides = changes.select("_batch", row.alias("new"), F.lag(row).over(own).alias("old"))
    one = sides.select("_batch", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))).alias("x"))
    names = ("customers", "returned_m1", "revenue")
    cells = one.where("x.row.cohort_index >= 0").select("_batch", "x.sign", figures(F.col("x.row")).alias("f")).groupBy(
        F.col("f.cohort_month").alias("cohort_month"), "_batch").agg(*[F.sum(F.col("sign") * F.col(f"f.{c}")).alias(c) for c in names])
    upto = Window.partitionBy("cohort_month").orderBy("_batch")
    held = cells.select("cohort_month", "_batch", *[F.sum(c).over(upto).alias(c) for c in names], F.lead("_batch").over(upto).alias("until"))
    # The days of the calendar are few; each figure holds until the day of the next change.
    days = load_days.agg(F.array_sort(F.collect_set("day")).alias("days"))
    holds = lambda d: (d >= F.col("_batch")) & (F.col("until").isNull() | (d < F.col("until")))
    return with_scalar_row(held.where("customers > 0"), days).select(
        F.explode(F.filter("days", holds)).alias("loaded_day"), "cohort_month", "customers", "returned_m1", F.col("revenue").cast("decimal(38,3)").alias("revenue"))


COHORT_HISTORY_SQL = f"""WITH {CLEANED_CTE_SQL.replace("SELECT invoice, stock_code,", "SELECT CAST(loaded_at AS DATE) AS loaded, invoice, stock_code,")},
days AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS loaded_day FROM invoice_lines),
known AS (SELECT loaded_day, cleaned.* FROM days JOIN cleaned ON loaded <= loaded_day),
first AS (
  SELECT loaded_day, customer_id, CAST(date_trunc('month', min(invoice_date)) AS DATE) AS cohort_month
  FROM known WHERE is_return = 0 AND invoice_date IS NOT NULL GROUP BY ALL
),
active AS (
  SELECT loaded_day, customer_id, cohort_month, CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(line_revenue) AS revenue
  FROM known JOIN first USING (loaded_day, customer_id) WHERE invoice_date >= cohort_month GROUP BY ALL
)
SELECT loaded_day, cohort_month, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE month = cohort_month + INTERVAL 1 MONTH) AS returned_m1, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
FROM active GROUP BY ALL"""
