"""Products that are ordered together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.clean import CLEANED_CTE_SQL
from cohortlens.operators.quantiles import with_scalar_row

COMPANIONS = 5


def companion_products(cleaned: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """For each product the other products with the most orders in common beyond those expected by chance.

    The pairs of an order are counted where the order is, and equal pairs are added up before
    they are shuffled, so what moves is bounded by the pairs of products and not by the orders.
    """
    orders = cleaned.where("is_return = 0").groupBy("invoice").agg(F.array_sort(F.collect_set(F.upper("stock_code"))).alias("codes"))
    sizes = orders.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    first = orders.select("codes", F.posexplode("codes").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("both_orders"))
    # Counted over the products as well, true for every order, so that Spark takes the orders already shuffled
    # and does not read the lines again.
    n_orders = orders.agg(F.count_if(F.size("codes") >= 0).alias("n_orders"))
    known = with_scalar_row(pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b"), n_orders)
    # Compared as whole numbers: extra orders times all orders.
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    known = known.withColumn("extra", exact("both_orders") * exact("n_orders") - exact("n_a") * exact("n_b")).where("extra > 0")
    both = known.select(F.explode(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"),
                        "both_orders", "extra", "n_orders")
    place = F.row_number().over(Window.partitionBy("stock_code").orderBy(F.desc("extra"), "companion"))
    ranked = both.select(F.col("p.a").alias("stock_code"), F.col("p.b").alias("companion"), "both_orders", "extra", "n_orders")
    return ranked.withColumn("place", place).where(F.col("place") <= companions).select(
        "stock_code", "place", "companion", "both_orders", (F.col("extra").cast("double") / F.col("n_orders")).alias("extra_orders"))


COMPANION_PRODUCTS_SQL = f"""WITH {CLEANED_CTE_SQL},
items AS (SELECT DISTINCT invoice, upper(stock_code) AS code FROM cleaned WHERE is_return = 0),
sizes AS (SELECT code, count(*) AS n FROM items GROUP BY code),
pairs AS (
  SELECT a.code AS stock_code, b.code AS companion, count(*) AS both_orders
  FROM items a JOIN items b ON a.invoice = b.invoice AND a.code <> b.code GROUP BY ALL
),
scored AS (
  SELECT p.*, p.both_orders * (SELECT count(DISTINCT invoice) FROM items) - a.n * b.n AS extra
  FROM pairs p JOIN sizes a ON a.code = p.stock_code JOIN sizes b ON b.code = p.companion
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY extra DESC, companion) AS place FROM scored WHERE extra > 0)
SELECT stock_code, CAST(place AS INTEGER) AS place, companion, both_orders, extra / (SELECT count(DISTINCT invoice) FROM items) AS extra_orders
FROM ranked WHERE place <= 5"""
