"""Import profile, description normalization and the cleaned transaction table.

The cleaned table is a narrow (shuffle-free) projection + filter of the raw lines, so it
runs as one scan stage; the ``customer_id IS NOT NULL`` and ``stock_code IS NOT NULL``
predicates reach the parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.text import (
    ADMIN_STOCK_CODES, NOTE_WORDS, is_admin_code, is_note_description, is_return_invoice,
    normalize_whitespace, strip_trailing_cr,
)

CLEANED_COLUMNS = (
    "invoice", "stock_code", "description", "quantity", "invoice_date", "price",
    "customer_id", "country", "is_return", "line_revenue",
)


def import_profile(raw: DataFrame, approximate: bool = False, rsd: float = 0.005) -> DataFrame:
    """One-row post-import profile of the raw table (exact repeats counted).

    With ``approximate`` the distinct-customer count is a HyperLogLog++ estimate
    (``rsd`` relative standard deviation), which needs no shuffle of customer ids.
    """
    customers = (
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
        if approximate else F.countDistinct("customer_id").alias("customers")
    )
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("invoice_date").isNull()).alias("null_invoice_date"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        customers,
    )


def normalize_descriptions(raw: DataFrame) -> DataFrame:
    """Each distinct non-null description with its whitespace-normalized form."""
    return (
        raw.where(F.col("description").isNotNull())
        .select(F.col("description").alias("description_raw"))
        .distinct()
        .withColumn("description", normalize_whitespace(F.col("description_raw")))
    )


def double_space_count(descriptions: DataFrame, col: str = "description") -> DataFrame:
    """One row: how many rows of ``descriptions`` still hold two consecutive spaces."""
    return descriptions.agg(F.count_if(F.col(col).contains("  ")).alias("observed"))


def keep_product_line(customer_id: Column, stock_code: Column, description: Column) -> Column:
    """Row filter of the cleaned table: traceable customer, product code, not a warehouse note."""
    return (
        customer_id.isNotNull()
        & stock_code.isNotNull()
        & ~is_admin_code(stock_code)
        & (description.isNull() | ~is_note_description(description))
    )


def clean_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned invoice lines with return flag and exact line revenue (repeats kept).

    ``keep`` names extra input columns carried through unchanged (after the others).
    """
    desc = normalize_whitespace(F.col("description"))
    return (
        raw.where(keep_product_line(F.col("customer_id"), F.col("stock_code"), F.col("description")))
        .select(
            "invoice", "stock_code",
            desc.alias("description"),
            "quantity", "invoice_date", "price", "customer_id",
            strip_trailing_cr(F.col("country")).alias("country"),
            is_return_invoice(F.col("invoice")).alias("is_return"),
            (F.col("quantity") * F.col("price")).cast("decimal(21,3)").alias("line_revenue"),
            *keep,
        )
    )


def rfm_source(cleaned: DataFrame) -> DataFrame:
    """The projection of the cleaned table that the customer-feature step reads."""
    return cleaned.select(
        "customer_id", "invoice", "invoice_date", "quantity", "price", "line_revenue",
        "is_return", "country",
    )


def revenue_by_return(cleaned: DataFrame) -> DataFrame:
    """Lines and exact revenue of sales (0) and returns (1), with net revenue on each row."""
    by_flag = cleaned.groupBy("is_return").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_revenue").cast("decimal(31,3)").alias("revenue"),
    )
    # At most two rows: the window over them is a single tiny partition.
    return by_flag.withColumn(
        "net_revenue", F.sum("revenue").over(Window.partitionBy()).cast("decimal(31,3)")
    ).select("is_return", "lines", "revenue", "net_revenue")


def country_revenue(cleaned: DataFrame) -> DataFrame:
    """Per country: exact net revenue, distinct customers and the share of lines that are returns."""
    return cleaned.groupBy("country").agg(
        F.sum("line_revenue").cast("decimal(31,3)").alias("net_revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("is_return").alias("return_rate"),
    )


def admin_codes_left(cleaned: DataFrame) -> DataFrame:
    """One row: distinct administrative stock codes still present (expected 0)."""
    return (
        cleaned.where(is_admin_code(F.col("stock_code")))
        .agg(F.countDistinct("stock_code").alias("observed"))
    )


# DuckDB statement of the cleaned table over a view named invoice_lines.
_ADMIN_SQL = ", ".join(f"'{c.lower()}'" for c in ADMIN_STOCK_CODES)
_NOTES_SQL = "|".join(NOTE_WORDS)
CLEANED_CTE_SQL = rf"""
cleaned AS (
  SELECT invoice, stock_code,
         trim(regexp_replace(description, '[ \t\n\r\f\p{{Z}}]+', ' ', 'g')) AS description,
         quantity, invoice_date, price, customer_id,
         regexp_replace(country, '\r+$', '') AS country,
         CASE WHEN upper(substr(invoice, 1, 1)) = 'C' THEN 1 ELSE 0 END AS is_return,
         CAST(quantity * price AS DECIMAL(21,3)) AS line_revenue
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL
    AND lower(stock_code) NOT IN ({_ADMIN_SQL})
    AND (description IS NULL OR NOT regexp_matches(
          lower(trim(regexp_replace(description, '[ \t\n\r\f\p{{Z}}]+', ' ', 'g'))),
          '({_NOTES_SQL})'))
)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEANED_CTE_SQL}\nSELECT * FROM cleaned"

IMPORT_PROFILE_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE invoice_date IS NULL) AS null_invoice_date,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
       min(invoice_date) AS first_invoice_date,
       max(invoice_date) AS last_invoice_date,
       count(DISTINCT customer_id) AS customers
FROM invoice_lines"""

NORMALIZE_DESCRIPTION_SQL = r"""
SELECT description AS description_raw,
       trim(regexp_replace(description, '[ \t\n\r\f\p{Z}]+', ' ', 'g')) AS description
FROM (SELECT DISTINCT description FROM invoice_lines WHERE description IS NOT NULL)"""

REVENUE_BY_RETURN_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT is_return, count(*) AS lines,
       CAST(sum(line_revenue) AS DECIMAL(31,3)) AS revenue,
       CAST(sum(sum(line_revenue)) OVER () AS DECIMAL(31,3)) AS net_revenue
FROM cleaned GROUP BY is_return"""

COUNTRY_REVENUE_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT country, CAST(sum(line_revenue) AS DECIMAL(31,3)) AS net_revenue,
       count(DISTINCT customer_id) AS customers, avg(is_return) AS return_rate
FROM cleaned GROUP BY country"""

RFM_SOURCE_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT customer_id, invoice, invoice_date, quantity, price, line_revenue, is_return, country
FROM cleaned"""
