"""Data-quality checks and dataset targets, returned as rows instead of printed.

Each table is aggregated once for all of its checks, and the one row of results is then
turned into rows of (check, observed, expected, ok). A failed check is reported, never raised.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import is_admin_code
from cohortlens.operators import clean as C
from cohortlens.operators import cohort as H
from cohortlens.operators.cohort import ACTIVITY_CTE_SQL
from cohortlens.operators.clean import _ADMIN_SQL
from cohortlens.operators.quantiles import with_scalar_row


def _rows(observed: DataFrame, expected: dict, value_type: str, key: str) -> DataFrame:
    """Turn a one-row frame of observed values into (key, observed, expected, ok) rows."""
    pairs = [F.struct(
        F.lit(name).alias(key), F.col(name).cast(value_type).alias("observed"),
        F.lit(expected.get(name)).cast(value_type).alias("expected"),
    ) for name in observed.columns]
    return observed.select(F.inline(F.array(*pairs))).withColumn("ok", F.col("observed") == F.col("expected"))


def dq_checks(raw: DataFrame, cleaned: DataFrame | None = None, cohort: DataFrame | None = None,
              retention: DataFrame | None = None) -> DataFrame:
    """Five checks over the raw, cleaned, cohort and retention tables, all expected 0.

    Stage tables that are not given are derived from ``raw``.
    """
    cleaned = C.clean_transactions(raw) if cleaned is None else cleaned
    cohort = H.cohort_analysis(cleaned) if cohort is None else cohort
    retention = H.cohort_retention(cohort) if retention is None else retention
    index = F.col("cohort_index")
    off = (index == 0) & (F.col("retention_rate_pct") != 100)
    observed = cleaned.agg(
        F.count_if(F.col("description").contains("  ")).alias("double_space_descriptions"),
        F.count_distinct(F.when(is_admin_code(F.col("stock_code")), F.col("stock_code"))).alias("admin_codes_left"),
    )
    observed = with_scalar_row(observed, raw.agg(F.count_if(F.col("invoice_date").isNull()).alias("null_invoice_date")))
    # The grid counts every row of the cohort table once.
    observed = with_scalar_row(observed, retention.agg(
        F.coalesce(F.sum(F.when(index < 0, F.col("active_customers"))), F.lit(0)).alias("negative_cohort_index"),
        F.count_distinct(F.when(off, F.col("retention_rate_pct"))).alias("index0_not_100"),
    ))
    return _rows(observed, {name: 0 for name in observed.columns}, "bigint", "check")


TARGET_NAMES = (
    "raw_rows", "raw_null_customer", "cleaned_rows", "sale_lines", "return_lines",
    "sale_revenue", "return_revenue", "net_revenue", "cohort_rows", "retention_rows",
)


def dataset_targets(raw: DataFrame, targets: dict | None = None) -> DataFrame:
    """Headline counts and revenues against operator-supplied targets (null when not given)."""
    targets = {k: Decimal(str(v)) for k, v in (targets or {}).items()}
    cleaned = C.clean_transactions(raw)
    sale, ret = F.col("is_return") == 0, F.col("is_return") == 1
    rev = F.col("line_revenue")
    zero = F.lit(0).cast("decimal(31,3)")
    c = cleaned.agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count_if(sale).alias("sale_lines"),
        F.count_if(ret).alias("return_lines"),
        F.coalesce(F.sum(F.when(sale, rev)), zero).alias("sale_revenue"),
        F.coalesce(F.sum(F.when(ret, rev)), zero).alias("return_revenue"),
        F.coalesce(F.sum(rev), zero).alias("net_revenue"),
    )
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                F.count_if(F.col("customer_id").isNull()).alias("raw_null_customer"))
    grid = H.cohort_counts(H.cohort_analysis(cleaned)).agg(
        F.coalesce(F.sum("active_customers"), F.lit(0)).alias("cohort_rows"), F.count(F.lit(1)).alias("retention_rows"))
    observed = with_scalar_row(with_scalar_row(c, r), grid).select(*TARGET_NAMES)
    return _rows(observed, targets, "decimal(31,3)", "target")


DQ_CHECKS_SQL = f"""WITH {ACTIVITY_CTE_SQL},
obs AS (
  SELECT 'double_space_descriptions' AS "check",
         (SELECT count(*) FROM cleaned WHERE contains(description, '  ')) AS observed
  UNION ALL SELECT 'null_invoice_date', (SELECT count(*) FROM invoice_lines WHERE invoice_date IS NULL)
  UNION ALL SELECT 'admin_codes_left',
         (SELECT count(DISTINCT stock_code) FROM cleaned WHERE lower(stock_code) IN ({_ADMIN_SQL}))
  UNION ALL SELECT 'negative_cohort_index', (SELECT count(*) FROM cohort WHERE cohort_index < 0)
  UNION ALL SELECT 'index0_not_100',
         (SELECT count(DISTINCT retention_rate_pct) FROM retention
          WHERE cohort_index = 0 AND retention_rate_pct <> 100)
)
SELECT "check", CAST(observed AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected,
       observed = 0 AS ok FROM obs"""

DATASET_TARGETS_SQL = f"""WITH {ACTIVITY_CTE_SQL},
obs AS (
  SELECT 'raw_rows' AS target, CAST((SELECT count(*) FROM invoice_lines) AS DECIMAL(31,3)) AS observed
  UNION ALL SELECT 'raw_null_customer', (SELECT count(*) FROM invoice_lines WHERE customer_id IS NULL)
  UNION ALL SELECT 'cleaned_rows', (SELECT count(*) FROM cleaned)
  UNION ALL SELECT 'sale_lines', (SELECT count(*) FROM cleaned WHERE is_return = 0)
  UNION ALL SELECT 'return_lines', (SELECT count(*) FROM cleaned WHERE is_return = 1)
  UNION ALL SELECT 'sale_revenue', (SELECT coalesce(sum(line_revenue), 0) FROM cleaned WHERE is_return = 0)
  UNION ALL SELECT 'return_revenue', (SELECT coalesce(sum(line_revenue), 0) FROM cleaned WHERE is_return = 1)
  UNION ALL SELECT 'net_revenue', (SELECT coalesce(sum(line_revenue), 0) FROM cleaned)
  UNION ALL SELECT 'cohort_rows', (SELECT count(*) FROM cohort)
  UNION ALL SELECT 'retention_rows', (SELECT count(*) FROM retention)
)
SELECT target, CAST(observed AS DECIMAL(31,3)) AS observed, CAST(NULL AS DECIMAL(31,3)) AS expected,
       CAST(NULL AS BOOLEAN) AS ok FROM obs"""
