"""Jobs that look back: returns traced to their sale, segments month by month, subtotals and spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import asof, clustering, companions, history, lifetime, silhouette_bounds, summaries
from cohortlens.operators.rfm import population_medians, rfm_log_features, scaled_features
from cohortlens.plans.batch import cleaned, segmented, stored_features
from cohortlens.plans.runs import batch_contributions, restated_rows
from cohortlens.sources.storage import workspace, write_table
from cohortlens.sources.tables import account_changes, customer_accounts, invoice_lines


def return_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    return asof.return_origins(cleaned(spark, source_dir))


def manager_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return asof.manager_revenue(cleaned(spark, source_dir), customer_accounts(spark, source_dir), account_changes(spark, source_dir))


def _past_segments(spark: SparkSession, source_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Totals per customer and month, and the segment of every customer in every month, each written once."""
    ws = workspace(spark, source_dir, job)
    months = write_table(history.customer_months(cleaned(spark, source_dir)), f"{ws}/customer_months")
    features = write_table(history.features_by_month(months), f"{ws}/features_by_month")
    return months, write_table(history.segments_by_month(features), f"{ws}/segments_by_month")


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.segment_migration(_past_segments(spark, source_dir, "segment_migration")[1])


def campaign_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    months, segments = _past_segments(spark, source_dir, "campaign_backtest")
    return history.campaign_backtest(segments, months)


def revenue_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.revenue_breakdown(cleaned(spark, source_dir), segmented(spark, source_dir, "revenue_breakdown"))


def reorder_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.reorder_curve(cleaned(spark, source_dir))


def period_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{workspace(spark, source_dir, 'period_summary')}/monthly_summaries"
    return summaries.period_summary(write_table(summaries.monthly_summaries(cleaned(spark, source_dir)), path))


def misplaced_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who lie closer to another cluster than to their own, with the segments of both."""
    ws = workspace(spark, source_dir, "misplaced_customers")
    rfm = stored_features(spark, source_dir, "misplaced_customers")
    z = write_table(scaled_features(rfm_log_features(rfm)), f"{ws}/scaled_features")
    centroids = clustering.lloyd_many(z, [clustering.FIXED_CENTROIDS])[0]["centroids"]
    assigned = clustering.assign(z, [tuple(c) for c in centroids])
    points = write_table(z.join(assigned.select("customer_id", "cluster"), "customer_id"), f"{ws}/clusters")
    labels = clustering.cluster_labels(clustering.cluster_profile(points, rfm), population_medians(rfm)).select("cluster", "segment")
    found = silhouette_bounds.misplaced(points, silhouette_bounds.cell_moments(points))
    return found.join(F.broadcast(labels), "cluster").join(F.broadcast(labels.toDF("near_cluster", "near_segment")), "near_cluster").select(
        "customer_id", "cluster", "near_cluster", "silhouette", "segment", "near_segment")


def expected_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer is expected to bring in over the next year; the fitted parameters are written beside it."""
    ws, lines = workspace(spark, source_dir, "expected_lifetime_value"), cleaned(spark, source_dir)
    histories = write_table(lifetime.purchase_histories(lines), f"{ws}/purchase_histories")
    counts = write_table(histories.groupBy(*lifetime.HISTORY).agg(F.count(F.lit(1)).alias("n")), f"{ws}/equal_histories")
    model = lifetime.fit_purchase_model(counts)
    write_table(spark.createDataFrame([model], list(model._fields)), f"{ws}/parameters")
    value = stored_features(spark, source_dir, "expected_lifetime_value").select("customer_id", "monetary")
    return lifetime.expected_purchases(histories, model).join(value, "customer_id").select(
        "customer_id", "purchases", "active_probability", "expected_purchases",
        (F.col("expected_purchases") * F.col("monetary") / F.col("purchases")).alias("expected_value"))


def cohort_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort figures after every nightly load, from the rows that each load restated."""
    ws, raw = workspace(spark, source_dir, "cohort_history"), invoice_lines(spark, source_dir)
    loads = write_table(batch_contributions(raw, "loaded_at"), f"{ws}/loads")
    changes = write_table(restated_rows(None, loads), f"{ws}/changes")
    return history.cohort_history(changes, raw.select(F.to_date("loaded_at").alias("day")))


def companion_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return companions.companion_products(cleaned(spark, source_dir))
