"""Summaries that answer many questions at once: subtotals, spans of months, and the reorder curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.clean import CLEANED_CTE_SQL
from cohortlens.operators.cohort import month_start
from cohortlens.operators.quantiles import with_scalar_row
from cohortlens.operators.segments import SEGMENTS_CTE_SQL

BREAKDOWN = ("country", "month", "segment")
#: Size of the sketches of a month. Distinct customers are off by 0.6 % and ranks by 0.3 % on average.
CUSTOMER_SKETCH, VALUE_SKETCH = 15, 2000


def revenue_breakdown(cleaned: DataFrame, segmented: DataFrame) -> DataFrame:
    """Net revenue and customers by country, month and segment, with every subtotal and the total.

    The lines are added up per customer, country and month first, so the eight groupings
    repeat these few rows and not the lines.
    """
    cells = cleaned.groupBy("customer_id", "country", month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum("line_revenue").cast("decimal(31,3)").alias("revenue"))
    chosen = F.concat_ws("+", *[F.when(F.grouping(c) == 0, c) for c in BREAKDOWN])
    return cells.join(segmented.select("customer_id", "segment"), "customer_id").cube(*BREAKDOWN).agg(
        chosen.alias("chosen"), F.sum("revenue").cast("decimal(31,3)").alias("net_revenue"), F.countDistinct("customer_id").alias("customers")
    ).select(F.when(F.col("chosen") == "", "total").otherwise(F.col("chosen")).alias("grouped_by"), *BREAKDOWN, "net_revenue", "customers")


def reorder_curve(cleaned: DataFrame) -> DataFrame:
    """Share of new customers who have ordered again after any number of days (product-limit estimate).

    A customer who has not ordered again counts for as long as it has been watched, and then
    leaves the number at risk, so young customers do not pull the curve down.
    """
    bought = cleaned.where("is_return = 0 AND invoice_date IS NOT NULL").select("customer_id", F.to_date("invoice_date").alias("day"))
    # Distinct days of one customer are bounded by the calendar.
    days = bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("day")).alias("days"))
    waits = with_scalar_row(days, bought.agg(F.max("day").alias("last"))).select(
        F.date_diff(F.coalesce(F.try_element_at("days", F.lit(2)), "last"), F.col("days")[0]).alias("days"),
        (F.size("days") > 1).cast("long").alias("reordered"))
    # One row for each number of days, so a single task can add them up in order.
    table = waits.groupBy("days").agg(F.count(F.lit(1)).alias("leaving"), F.sum("reordered").alias("reordered"))
    table = table.withColumn("at_risk", F.sum("leaving").over(Window.orderBy(F.desc("days")))).where("reordered > 0")
    still = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return table.select("days", "at_risk", "reordered", (1 - still).alias("reordered_share"))


def monthly_summaries(cleaned: DataFrame) -> DataFrame:
    """One row per month with sales: orders, revenue, and sketches of customers and of order values.

    The sketches of several months can be merged, so any span of months is answered from these rows.
    """
    orders = cleaned.where("is_return = 0 AND invoice_date IS NOT NULL").groupBy(
        "customer_id", "invoice", month_start(F.col("invoice_date")).alias("month")
    ).agg(F.sum("line_revenue").cast("decimal(31,3)").alias("value"))
    return orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").cast("decimal(38,3)").alias("revenue"),
        F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH).alias("customers"),
        F.kll_sketch_agg_double(F.col("value").cast("double"), VALUE_SKETCH).alias("order_values"))


def period_summary(summaries: DataFrame) -> DataFrame:
    """Orders, revenue, customers and median order value of every span of months, from monthly summaries."""
    firsts = summaries.agg(F.array_sort(F.collect_list("month")).alias("firsts"))
    spans = with_scalar_row(summaries, firsts).withColumn("first_month", F.explode(F.filter("firsts", lambda x: x <= F.col("month"))))
    upto = Window.partitionBy("first_month").orderBy("month")
    return spans.select(
        "first_month", F.col("month").alias("last_month"), F.sum("orders").over(upto).alias("orders"),
        F.sum("revenue").over(upto).cast("decimal(38,3)").alias("revenue"),
        F.hll_union_agg("customers").over(upto).alias("customers"), F.kll_merge_agg_double("order_values").over(upto).alias("order_values"),
    ).select(
        "first_month", "last_month", "orders", "revenue", F.hll_sketch_estimate("customers").cast("double").alias("customers_estimate"),
        F.kll_sketch_get_quantile_double("order_values", F.lit(0.5)).alias("median_order_estimate"))


# ---- DuckDB statements ----

REVENUE_BREAKDOWN_SQL = f"""WITH {SEGMENTS_CTE_SQL},
lines AS (SELECT country, CAST(date_trunc('month', invoice_date) AS DATE) AS month, segment, line_revenue, customer_id FROM cleaned JOIN seg USING (customer_id))
SELECT CASE WHEN grouping(country) + grouping(month) + grouping(segment) = 3 THEN 'total' ELSE concat_ws('+',
         CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
         CASE WHEN grouping(segment) = 0 THEN 'segment' END) END AS grouped_by,
       country, month, segment, CAST(sum(line_revenue) AS DECIMAL(31,3)) AS net_revenue, count(DISTINCT customer_id) AS customers
FROM lines GROUP BY CUBE (country, month, segment)"""

REORDER_CURVE_SQL = f"""WITH {CLEANED_CTE_SQL},
bought AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM cleaned WHERE is_return = 0 AND invoice_date IS NOT NULL),
ordered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS place FROM bought),
waits AS (
  SELECT date_diff('day', a.day, coalesce(b.day, (SELECT max(day) FROM bought))) AS days, b.day IS NOT NULL AS reorders
  FROM ordered a LEFT JOIN ordered b ON b.customer_id = a.customer_id AND b.place = 2 WHERE a.place = 1
),
steps AS (
  SELECT days, count(*) FILTER (WHERE reorders) AS reordered, (SELECT count(*) FROM waits w WHERE w.days >= waits.days) AS at_risk
  FROM waits GROUP BY days
)
SELECT CAST(days AS INTEGER) AS days, at_risk, reordered,
       1 - product(1 - reordered / at_risk) OVER (ORDER BY days) AS reordered_share
FROM steps WHERE reordered > 0"""
