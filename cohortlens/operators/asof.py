"""Looking up what held at the time: the sale behind a return, the manager at an invoice date.

Both sides become one stream of events for each key, and a running maximum over it carries the
latest earlier event along. No pair of rows is formed, so the cost does not depend on how many
earlier events a row has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.clean import CLEANED_CTE_SQL
from cohortlens.operators.cohort import month_start


def return_origins(cleaned: DataFrame) -> DataFrame:
    """The latest sale of the same product to the same customer before each returned product.

    Of several sales at that moment, the greatest invoice number counts. Returns without an
    earlier sale keep nulls. Lines of one product in one invoice are one event.
    """
    dated = cleaned.where("invoice_date IS NOT NULL").withColumn("stock_code", F.upper("stock_code"))
    events = dated.groupBy("customer_id", "stock_code", "invoice_date", "invoice", "is_return").agg(
        (-F.sum("quantity")).alias("returned_quantity"))
    sale = F.when(F.col("is_return") == 0, F.struct(F.col("invoice_date").alias("sale_date"), F.col("invoice").alias("sale_invoice")))
    # Rows of the same moment are part of the range, so a sale counts for a return at its own time.
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date")
    found = events.withColumn("sale", F.max(sale).over(so_far)).where("is_return = 1")
    return found.select(
        "customer_id", "invoice", "invoice_date", "stock_code", "returned_quantity", "sale.sale_invoice", "sale.sale_date",
        F.timestamp_diff("DAY", F.col("sale.sale_date"), F.col("invoice_date")).cast("int").alias("days_kept"),
    )


def manager_revenue(cleaned: DataFrame, accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Net revenue and customers per month and the account manager of the time.

    The latest change not after the invoice date names the manager; before the first change it
    is the one that the change replaced, and without changes the account's present one.
    ``moved_revenue`` is the part from customers who have another manager now.
    """
    log = changes.where("field = 'account_manager'").select(
        "customer_id", F.col("changed_at").alias("at"), F.struct("changed_at", "change_id", "old_value", "new_value").alias("change"))
    lines = cleaned.where("invoice_date IS NOT NULL").groupBy("customer_id", F.col("invoice_date").alias("at")).agg(
        F.sum("line_revenue").cast("decimal(31,3)").alias("revenue"))
    events = lines.withColumn("change", F.lit(None).cast(log.schema["change"].dataType)).unionByName(
        log.withColumn("revenue", F.lit(None).cast("decimal(31,3)")))
    whole = Window.partitionBy("customer_id")
    events = events.withColumns({
        "latest": F.max("change").over(whole.orderBy("at")), "first": F.min("change").over(whole)}).where("revenue IS NOT NULL")
    now = accounts.select("customer_id", F.col("account_manager").alias("now"))
    manager = (
        F.when(F.col("latest").isNotNull(), F.col("latest.new_value"))
        .when(F.col("first").isNotNull(), F.col("first.old_value")).otherwise(F.col("now"))
    )
    credited = events.join(now, "customer_id", "left").select(
        month_start(F.col("at")).alias("month"), manager.alias("account_manager"), "now", "customer_id", "revenue")
    moved = F.when(~F.col("account_manager").eqNullSafe(F.col("now")), F.col("revenue")).otherwise(0)
    return credited.groupBy("month", "account_manager").agg(
        F.sum("revenue").cast("decimal(31,3)").alias("net_revenue"), F.countDistinct("customer_id").alias("customers"),
        F.sum(moved).cast("decimal(31,3)").alias("moved_revenue"))


# ---- DuckDB statements ----

RETURN_ORIGINS_SQL = f"""WITH {CLEANED_CTE_SQL},
dated AS (SELECT * REPLACE (upper(stock_code) AS stock_code) FROM cleaned WHERE invoice_date IS NOT NULL),
returned AS (
  SELECT customer_id, invoice, invoice_date, stock_code, CAST(-sum(quantity) AS BIGINT) AS returned_quantity
  FROM dated WHERE is_return = 1 GROUP BY ALL
),
matched AS (
  SELECT r.*, s.invoice AS sale_invoice, s.invoice_date AS sale_date,
         row_number() OVER (PARTITION BY r.customer_id, r.invoice, r.invoice_date, r.stock_code
                            ORDER BY s.invoice_date DESC NULLS LAST, s.invoice DESC) AS place
  FROM returned r LEFT JOIN dated s
    ON s.is_return = 0 AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_date <= r.invoice_date
)
SELECT * EXCLUDE (place), CAST(floor((epoch(invoice_date) - epoch(sale_date)) / 86400) AS INTEGER) AS days_kept
FROM matched WHERE place = 1"""

MANAGER_REVENUE_SQL = f"""WITH {CLEANED_CTE_SQL},
changes AS (SELECT DISTINCT * FROM account_changes WHERE field = 'account_manager'),
dated AS (SELECT row_number() OVER () AS id, customer_id, invoice_date, line_revenue FROM cleaned WHERE invoice_date IS NOT NULL),
latest AS (
  SELECT id, new_value, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS place
  FROM dated JOIN changes USING (customer_id) WHERE changed_at <= invoice_date
),
earliest AS (
  SELECT customer_id, old_value, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS place FROM changes
),
credited AS (
  SELECT d.*, a.account_manager AS now,
         CASE WHEN l.id IS NOT NULL THEN l.new_value WHEN e.customer_id IS NOT NULL THEN e.old_value ELSE a.account_manager END AS manager
  FROM dated d LEFT JOIN latest l ON l.id = d.id AND l.place = 1
  LEFT JOIN earliest e ON e.customer_id = d.customer_id AND e.place = 1
  LEFT JOIN customer_accounts a ON a.customer_id = d.customer_id
)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, manager AS account_manager,
       CAST(sum(line_revenue) AS DECIMAL(31,3)) AS net_revenue, count(DISTINCT customer_id) AS customers,
       CAST(sum(CASE WHEN manager IS DISTINCT FROM now THEN line_revenue ELSE 0 END) AS DECIMAL(31,3)) AS moved_revenue
FROM credited GROUP BY ALL"""
