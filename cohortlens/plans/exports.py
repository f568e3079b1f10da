"""Export jobs: the cleaned table as the feature step's UTF-16 TSV, segment files as CSV.

Files are written by the executors in parallel (one file per task); readers use explicit
schemas, so a round trip gives back the same typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from cohortlens.operators import clean as C
from cohortlens.operators import cohort as H
from cohortlens.operators import segments as S
from cohortlens.sources import files as X
from cohortlens.sources.storage import workspace, write_table
from cohortlens.sources.tables import CLEANED_SCHEMA, invoice_lines

RETENTION_SCHEMA = StructType([
    StructField("cohort_month", DateType()),
    StructField("cohort_index", IntegerType()),
    StructField("active_customers", LongType()),
    StructField("initial_customers", LongType()),
    StructField("retention_rate_pct", DecimalType(10, 2)),
])

SEGMENT_FILE_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("recency", IntegerType()),
    StructField("frequency", LongType()),
    StructField("monetary", DoubleType()),
    StructField("return_rate", DoubleType()),
    StructField("segment", StringType()),
])

ENRICHED_SCHEMA = StructType(SEGMENT_FILE_SCHEMA.fields + [
    StructField("net_revenue_all", DoubleType()),
    StructField("revenue_share_pct", DoubleType()),
    StructField("avg_per_customer", DoubleType()),
    StructField("risk_highlight", StringType()),
    StructField("priority_tier", StringType()),
    StructField("full_scale", IntegerType()),
])


def export_cleaned(cleaned: DataFrame, path: str) -> DataFrame:
    """Write the cleaned table as headerless UTF-16 TSV and return it read back."""
    X.write_utf16_tsv(cleaned.select(*CLEANED_SCHEMA.fieldNames()), path)
    return X.read_utf16_tsv(cleaned.sparkSession, path, CLEANED_SCHEMA)


def export_segments(enriched: DataFrame, path: str) -> DataFrame:
    """Write enriched segments as UTF-8 CSV with header (stable file contents) and read back."""
    ordered = enriched.select(*ENRICHED_SCHEMA.fieldNames()).repartition(
        "customer_id").sortWithinPartitions("customer_id")
    X.write_csv(ordered, path)
    return X.read_csv(enriched.sparkSession, path, ENRICHED_SCHEMA)


def enrich_segment_file(spark: SparkSession, segment_file: str, out_path: str) -> dict[str, DataFrame]:
    """Read a customer segment CSV, enrich it, write the enriched CSV and report counts."""
    seg = X.read_csv(spark, segment_file, SEGMENT_FILE_SCHEMA)
    enriched = S.enriched_segments(seg)
    written = export_segments(enriched, out_path)
    risk = written.groupBy("risk_highlight").agg(F.count(F.lit(1)).alias("customers"))
    return {
        "enriched": written,
        "tier_counts": write_table(S.tier_counts(written), f"{out_path}_tier_counts"),
        "risk_counts": write_table(risk, f"{out_path}_risk_counts"),
    }


def retention_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the retention grid as text and build the dashboard heatmap from the file."""
    path = f"{workspace(spark, source_dir, 'retention_heatmap')}/retention_tsv"
    cleaned = C.clean_transactions(invoice_lines(spark, source_dir))
    X.write_utf16_tsv(H.cohort_retention(H.cohort_analysis(cleaned)), path)
    return H.retention_heatmap(X.read_flexible(spark, path, RETENTION_SCHEMA))


def export_cleaned_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = workspace(spark, source_dir, "export_cleaned_tsv")
    return export_cleaned(C.clean_transactions(invoice_lines(spark, source_dir)), f"{ws}/cleaned_tsv")


def export_segments_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    from cohortlens.plans.batch import enriched
    ws = workspace(spark, source_dir, "export_segments_csv")
    return export_segments(enriched(spark, source_dir, "export_segments_csv"), f"{ws}/segments_csv")
