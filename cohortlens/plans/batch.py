"""Batch jobs over the input tables, one function per published data set.

Each function takes the Spark session and the folder holding the input parquet tables,
and returns a DataFrame. Jobs that publish a table write it below the shared workspace
(see ``cohortlens.sources.storage``) and return the table read back, so callers never
recompute the stage from the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import is_admin_code
from cohortlens.operators import clean as C
from cohortlens.operators import cohort as H
from cohortlens.operators import clustering as K
from cohortlens.operators import reports as P
from cohortlens.operators import rfm as R
from cohortlens.operators import segments as S
from cohortlens.operators.quality import dq_checks as _dq_checks
from cohortlens.operators.quality import dataset_targets as _dataset_targets
from cohortlens.plans.exports import export_segments
from cohortlens.sources.storage import workspace, write_table
from cohortlens.sources.tables import customer_accounts, invoice_lines

# ---------------------------------------------------------------- shared stages


def cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.clean_transactions(invoice_lines(spark, source_dir))


def cohort_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.cohort_analysis(cleaned(spark, source_dir))


def retention_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.cohort_retention(cohort_table(spark, source_dir))


def features_of(cleaned_rows: DataFrame, ws: str) -> DataFrame:
    """Customer features of cleaned rows, from invoice totals written under ``ws``.

    The features need the totals twice, for each customer and for the latest date of all, so
    the lines behind them are read and cleaned once.
    """
    return R.rfm_from_invoice_totals(write_table(R.invoice_totals(cleaned_rows), f"{ws}/invoice_totals"))


def features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_of(cleaned(spark, source_dir), workspace(spark, source_dir, "customer_features"))


def stored_features(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """Customer features written once for a job that reads them several times."""
    return write_table(features(spark, source_dir), f"{workspace(spark, source_dir, job)}/customer_features")


def segmented(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """Rule segments (deterministic), built over stored features and written once."""
    rfm = stored_features(spark, source_dir, job)
    seg = S.rule_segments(rfm, R.population_medians(rfm))
    return write_table(seg, f"{workspace(spark, source_dir, job)}/rule_segments")


def scaled(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    rfm = stored_features(spark, source_dir, job)
    z = R.scaled_features(R.rfm_log_features(rfm))
    return write_table(z, f"{workspace(spark, source_dir, job)}/scaled_features")


def stored_retention(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """The retention grid written once for a job that reads it more than once."""
    return write_table(retention_table(spark, source_dir), f"{workspace(spark, source_dir, job)}/retention")


def fixed_assignment(spark: SparkSession, source_dir: str, job: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(customer features, scaled features, fixed-centroid assignment), each written once for reuse."""
    ws = workspace(spark, source_dir, job)
    rfm = stored_features(spark, source_dir, job)
    z = write_table(R.scaled_features(R.rfm_log_features(rfm)), f"{ws}/scaled_features")
    return rfm, z, write_table(K.assign(z), f"{ws}/fixed_assignment")


# ---------------------------------------------------------------- import and cleaning


def import_profile(spark, source_dir):
    return C.import_profile(invoice_lines(spark, source_dir))


def approx_import_profile(spark, source_dir):
    return C.import_profile(invoice_lines(spark, source_dir), approximate=True)


def normalize_description(spark, source_dir):
    out = C.normalize_descriptions(invoice_lines(spark, source_dir))
    stored = write_table(out, f"{workspace(spark, source_dir, 'normalize_description')}/descriptions")
    left = C.double_space_count(stored).first()["observed"]
    if left:
        raise AssertionError(f"{left} normalized descriptions still hold two consecutive spaces")
    return stored


def clean_transactions(spark, source_dir):
    path = f"{workspace(spark, source_dir, 'clean_transactions')}/cleaned"
    stored = write_table(cleaned(spark, source_dir), path)
    checks = stored.agg(
        F.count_if(F.col("description").contains("  ")).alias("double_space"),
        F.count_if(is_admin_code(F.col("stock_code"))).alias("admin"),
    ).first()
    if checks["double_space"] or checks["admin"]:
        raise AssertionError(f"cleaned table failed its checks: {checks.asDict()}")
    return stored


def country_revenue(spark, source_dir):
    return C.country_revenue(cleaned(spark, source_dir))


def revenue_by_return(spark, source_dir):
    return C.revenue_by_return(cleaned(spark, source_dir))


def rfm_source(spark, source_dir):
    return C.rfm_source(cleaned(spark, source_dir))


def dq_checks(spark, source_dir):
    return _dq_checks(invoice_lines(spark, source_dir))


def dataset_targets(spark, source_dir, targets: dict | None = None):
    return _dataset_targets(invoice_lines(spark, source_dir), targets)


# ---------------------------------------------------------------- cohorts


def first_purchase(spark, source_dir):
    return H.first_purchase(cleaned(spark, source_dir))


def cohort_analysis(spark, source_dir):
    path = f"{workspace(spark, source_dir, 'cohort_analysis')}/cohort"
    stored = write_table(cohort_table(spark, source_dir), path)
    negative = stored.where(F.col("cohort_index") < 0).limit(1).count()
    if negative:
        raise AssertionError("cohort table holds a negative cohort_index")
    return stored


def pre_cohort_activity(spark, source_dir):
    return H.pre_cohort_activity(cleaned(spark, source_dir))


def cohort_counts(spark, source_dir):
    return H.cohort_counts(cohort_table(spark, source_dir))


def approx_cohort_counts(spark, source_dir):
    return H.approx_cohort_counts(cohort_table(spark, source_dir))


def cohort_sizes(spark, source_dir):
    return H.cohort_sizes(cohort_table(spark, source_dir))


def cohort_retention(spark, source_dir):
    path = f"{workspace(spark, source_dir, 'cohort_retention')}/retention"
    stored = write_table(retention_table(spark, source_dir), path)
    bad = stored.where((F.col("cohort_index") == 0) & (F.col("retention_rate_pct") != 100)).limit(1).count()
    if bad:
        raise AssertionError("a cohort_index 0 retention rate is not 100.00")
    return stored


def cohort_slice(spark, source_dir):
    return H.cohort_slice(stored_retention(spark, source_dir, "cohort_slice"))


def cohort_lifetime_value(spark, source_dir):
    path = f"{workspace(spark, source_dir, 'cohort_lifetime_value')}/cells"
    return H.lifetime_value(write_table(H.revenue_cells(cohort_table(spark, source_dir)), path))


def retention_matrix(spark, source_dir):
    return H.retention_matrix(retention_table(spark, source_dir))


def retention_curve(spark, source_dir):
    return H.retention_curve(stored_retention(spark, source_dir, "retention_curve"))


# ---------------------------------------------------------------- customer features


def rfm_features(spark, source_dir):
    return stored_features(spark, source_dir, "rfm_features")


def rfm_describe(spark, source_dir):
    return R.rfm_describe(stored_features(spark, source_dir, "rfm_describe"))


def approx_rfm_describe(spark, source_dir):
    return R.rfm_describe(stored_features(spark, source_dir, "approx_rfm_describe"), approximate=True)


def population_medians(spark, source_dir):
    return R.population_medians(stored_features(spark, source_dir, "population_medians"))


def approx_population_medians(spark, source_dir):
    return R.population_medians(
        stored_features(spark, source_dir, "approx_population_medians"), approximate=True
    )


def rfm_log_features(spark, source_dir):
    return R.rfm_log_features(features(spark, source_dir))


def scaled_features(spark, source_dir):
    return R.scaled_features(R.rfm_log_features(stored_features(spark, source_dir, "scaled_features")))


# ---------------------------------------------------------------- segments and reports


def rule_segments(spark, source_dir):
    return segmented(spark, source_dir, "rule_segments")


def risk_flag(spark, source_dir):
    return S.risk_flag(features(spark, source_dir))


def risk_counts(spark, source_dir):
    return S.risk_counts(S.risk_flag(features(spark, source_dir)))


def risk_profile(spark, source_dir):
    return S.risk_profile(S.risk_flag(features(spark, source_dir)))


def scatter_points(spark, source_dir):
    return S.scatter_points(segmented(spark, source_dir, "scatter_points"))


def priority_tier(spark, source_dir):
    return S.priority_tier(segmented(spark, source_dir, "priority_tier"))


def approx_priority_tier(spark, source_dir):
    return S.priority_tier(segmented(spark, source_dir, "approx_priority_tier"), approximate=True)


def enriched(spark, source_dir, job):
    seg = segmented(spark, source_dir, job)
    return write_table(S.enriched_segments(seg), f"{workspace(spark, source_dir, job)}/enriched_segments")


def enriched_segments(spark, source_dir):
    """The enriched segments as written to their CSV file with header."""
    path = f"{workspace(spark, source_dir, 'enriched_segments')}/enriched_csv"
    return export_segments(enriched(spark, source_dir, "enriched_segments"), path)


def segment_counts(spark, source_dir):
    return S.segment_counts(segmented(spark, source_dir, "segment_counts"))


def tier_counts(spark, source_dir):
    return S.tier_counts(enriched(spark, source_dir, "tier_counts"))


def tier_share(spark, source_dir):
    return S.tier_share(enriched(spark, source_dir, "tier_share"))


def segment_profile(spark, source_dir):
    return S.segment_profile(segmented(spark, source_dir, "segment_profile"))


def segment_revenue(spark, source_dir):
    return P.segment_revenue(segmented(spark, source_dir, "segment_revenue"))


def revenue_share(spark, source_dir):
    return P.revenue_share(segmented(spark, source_dir, "revenue_share"))


def segment_labels(spark, source_dir):
    return P.segment_labels(P.segment_revenue(segmented(spark, source_dir, "segment_labels")))


def kpi_summary(spark, source_dir):
    return P.kpi_summary(segmented(spark, source_dir, "kpi_summary"), retention_table(spark, source_dir))


def champions(spark, source_dir, job):
    seg = segmented(spark, source_dir, job)
    return P.champions_list(seg, workspace(spark, source_dir, job))


def champions_list(spark, source_dir):
    return champions(spark, source_dir, "champions_list")


def champions_page(spark, source_dir, page: int = 1):
    return P.champions_page(champions(spark, source_dir, "champions_page"), page)


#: Champions worth a call: regular buyers that have been silent for a month.
SILENT_REGULARS = ("frequency >= 5", "recency > 30")
LONGEST_SILENCE_FIRST = (("recency", False), ("monetary", False), ("customer_id", True))


def champions_search(spark, source_dir, conditions=SILENT_REGULARS, order=LONGEST_SILENCE_FIRST):
    path = f"{workspace(spark, source_dir, 'champions_search')}/found"
    return P.champions_search(champions(spark, source_dir, "champions_search"), conditions, order, path)


def champions_contacts(spark, source_dir):
    return P.champions_contacts(
        champions(spark, source_dir, "champions_contacts"), customer_accounts(spark, source_dir)
    )


def monetary_bins(spark, source_dir):
    return P.monetary_bins(champions(spark, source_dir, "monetary_bins"))


# ---------------------------------------------------------------- clustering


def fixed_centroid_assign(spark, source_dir):
    return K.assign(scaled(spark, source_dir, "fixed_centroid_assign"))


def fixed_centroid_inertia(spark, source_dir):
    return K.inertia(K.assign(scaled(spark, source_dir, "fixed_centroid_inertia")))


def lloyd_step(spark, source_dir):
    _, z, a = fixed_assignment(spark, source_dir, "lloyd_step")
    return K.lloyd_update(z, a)


def cluster_profile(spark, source_dir):
    rfm, _, a = fixed_assignment(spark, source_dir, "cluster_profile")
    return K.cluster_profile(a, rfm)


def cluster_labels(spark, source_dir):
    rfm, _, a = fixed_assignment(spark, source_dir, "cluster_labels")
    return K.cluster_labels(K.cluster_profile(a, rfm), R.population_medians(rfm))


def problem_clusters(spark, source_dir):
    rfm, _, a = fixed_assignment(spark, source_dir, "problem_clusters")
    return K.problem_clusters(a, rfm)


def silhouette_exact(spark, source_dir):
    _, z, a = fixed_assignment(spark, source_dir, "silhouette_exact")
    return K.silhouette_exact(z.join(a.select("customer_id", "cluster"), "customer_id"),
                              len(K.FIXED_CENTROIDS))


def sampled_silhouette(spark, source_dir):
    _, z, a = fixed_assignment(spark, source_dir, "sampled_silhouette")
    return K.sampled_silhouette(z.join(a.select("customer_id", "cluster"), "customer_id"),
                                K.FIXED_CENTROIDS)


def kmeans_lloyd(spark, source_dir):
    z = scaled(spark, source_dir, "kmeans_lloyd")
    fit = K.lloyd_many(z, [K.FIXED_CENTROIDS])[0]
    return K.assign(z, [tuple(c) for c in fit["centroids"]])
