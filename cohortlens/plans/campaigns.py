"""Invitation lists for product launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.segments import RISK_HIGH, TIER_1
from cohortlens.functions.text import strip_whitespace
from cohortlens.operators import clean as C
from cohortlens.operators import cohort as H
from cohortlens.operators import rfm as R
from cohortlens.operators import segments as S
from cohortlens.operators.quantiles import with_scalar_row
from cohortlens.plans.batch import features_of
from cohortlens.sources.storage import workspace, write_table
from cohortlens.sources.tables import customer_accounts, invoice_lines


def early_access_list(enriched: DataFrame, first_purchase: DataFrame, accounts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Top-priority customers with contacts, what to do, and the month of their next anniversary.

    Customers with a high return rate are reviewed before they are invited. ``snapshot`` is
    one row with the reference time of the customer features.
    """
    now, start = F.col("_snapshot"), F.col("cohort_month")
    years = F.floor(H.month_index(now, start) / 12).cast("int") + 1
    top = with_scalar_row(enriched.where(F.col("priority_tier") == TIER_1), snapshot)
    contacts = accounts.select(
        "customer_id", "company_name", F.lower(strip_whitespace(F.col("email"))).alias("email"), "account_manager")
    return top.join(first_purchase, "customer_id", "left").join(contacts, "customer_id", "left").select(
        "customer_id", "segment", "monetary", "return_rate",
        F.when(F.col("risk_highlight") == RISK_HIGH, "review").otherwise("invite").alias("action"),
        F.add_months(start, years * 12).alias("launch_month"), "company_name", "email", "account_manager",
    )


def early_access_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """From raw lines to the invitation list and the list of customers to review."""
    ws = workspace(spark, source_dir, "early_access_campaign")
    cleaned = write_table(C.clean_transactions(invoice_lines(spark, source_dir)), f"{ws}/cleaned")
    rfm = write_table(features_of(cleaned, ws), f"{ws}/customer_features")
    segmented = write_table(S.rule_segments(rfm, R.population_medians(rfm)), f"{ws}/segments")
    found = write_table(early_access_list(
        S.enriched_segments(segmented), H.first_purchase(cleaned), customer_accounts(spark, source_dir),
        R.snapshot_of(cleaned, "invoice_date"),
    ), f"{ws}/customers")
    write_table(found.where("action = 'invite'"), f"{ws}/invitations")
    write_table(found.where("action = 'review'"), f"{ws}/reviews")
    return found


EARLY_ACCESS_SQL = rf"""
WITH top AS (SELECT * FROM ({S.ENRICHED_SEGMENTS_SQL}) WHERE priority_tier = 'Tier 1 (Prioritas Utama)'),
starts AS ({H.FIRST_PURCHASE_SQL}),
now AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM ({C.CLEAN_TRANSACTIONS_SQL}))
SELECT top.customer_id, segment, monetary, return_rate,
       CASE WHEN risk_highlight = 'Risiko Tinggi' THEN 'review' ELSE 'invite' END AS action,
       CAST(cohort_month + to_years(CAST(date_diff('month', cohort_month, snapshot) // 12 + 1 AS INTEGER)) AS DATE)
         AS launch_month,
       company_name, lower(regexp_replace(email, '^[ \t\n\r\f\p{{Z}}]+|[ \t\n\r\f\p{{Z}}]+$', '', 'g')) AS email,
       account_manager
FROM top LEFT JOIN starts USING (customer_id) LEFT JOIN customer_accounts USING (customer_id), now"""
