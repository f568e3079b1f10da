"""Loading delivered export files into the raw invoice table.

A delivered file replaces all rows that the raw table holds of it, also when it has no data
line left. Only the delivered files are written (see ``cohortlens.sources.raw_store``), later
deliveries add to earlier ones, and merging the same delivery again gives the same table. A
resent copy under another name is another file and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_trailing_cr
from cohortlens.operators.clean import clean_transactions
from cohortlens.operators.cohort import first_purchase
from cohortlens.operators.rfm import population_medians, rfm_features
from cohortlens.operators.segments import rule_segments
from cohortlens.sources import landing as L
from cohortlens.sources.raw_store import deliver, raw_table
from cohortlens.sources.storage import job_folder, workspace, write_table
from cohortlens.sources.tables import RAW_COLUMNS, invoice_lines, landing_lines, redelivered_lines


def load_files(lines: DataFrame, parsed_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse landing lines once and write them as one table; return (loaded, rejected).

    The line text is kept only for rejected lines.
    """
    parsed = L.parse_landing(lines).select(
        "file_name", "line_no", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason", *RAW_COLUMNS,
    )
    table = write_table(parsed, parsed_path)
    return L.loaded_rows(table), L.rejected_rows(table)


def merge_report(raw: DataFrame, loaded: DataFrame, rejected: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: rows it replaces, adds and leaves as they were, and lines rejected.

    A row is unchanged when the file held an equal one before, repeats matched one to one.
    Missing and empty text are equal, and so are countries with and without a trailing
    carriage return.
    """
    text = {c: F.coalesce(c, F.lit("")) for c in ("invoice", "stock_code", "description")}
    text["country"] = F.coalesce(strip_trailing_cr(F.col("country")), F.lit(""))
    before = raw.withColumnRenamed("source_file", "file_name").join(files, "file_name", "left_semi")
    one, none = F.lit(1), F.lit(0)
    rows = before.select("file_name", *RAW_COLUMNS, one.alias("old"), none.alias("new")).unionByName(
        loaded.select("file_name", *RAW_COLUMNS, none.alias("old"), one.alias("new")))
    merged = (
        rows.withColumns(text).groupBy("file_name", *RAW_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .groupBy("file_name").agg(
            F.sum("old").alias("rows_replaced"), F.sum("new").alias("rows_added"),
            F.sum(F.least("old", "new")).alias("rows_unchanged"))
    )
    bad = rejected.groupBy("file_name").agg(F.count(one).alias("rows_rejected"))
    counts = ("rows_replaced", "rows_added", "rows_unchanged", "rows_rejected")
    return files.join(merged, "file_name", "left").join(bad, "file_name", "left").select(
        "file_name", *[F.coalesce(c, none).cast("long").alias(c) for c in counts])


# ---------------------------------------------------------------- jobs over input folders


def load_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = landing_lines(spark, source_dir)
    loaded, _ = load_files(lines, f"{workspace(spark, source_dir, 'load_landing_files')}/landed")
    deliver(f"{job_folder(spark, source_dir, 'load_landing_files')}/raw", loaded, lines.select("file_name"))
    return loaded.select("file_name", "line_no", *RAW_COLUMNS)


def landing_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.landing_rejects(landing_lines(spark, source_dir))


def landing_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.landing_file_report(landing_lines(spark, source_dir))


def merge_landing(spark: SparkSession, source_dir: str, job: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge the landing files; return the raw table, the rows loaded and the lines rejected."""
    lines = landing_lines(spark, source_dir)
    loaded, rejected = load_files(lines, f"{workspace(spark, source_dir, job)}/landed")
    store = f"{job_folder(spark, source_dir, job)}/raw"
    deliver(store, loaded, lines.select("file_name"))
    return raw_table(invoice_lines(spark, source_dir), store), loaded, rejected


def append_landing_to_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table after the landing files are merged into it."""
    return merge_landing(spark, source_dir, "append_landing_to_raw")[0]


def landing_merge_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge new files and corrected copies of loaded ones; report what each file changed."""
    ws = workspace(spark, source_dir, "landing_merge_report")
    columns = ["file_name", F.col("line_no").cast("long").alias("line_no"), "line"]
    lines = landing_lines(spark, source_dir).select(*columns).unionByName(
        redelivered_lines(spark, source_dir).select(*columns))
    loaded, rejected = load_files(lines, f"{ws}/landed")
    write_table(rejected, f"{ws}/quarantine")
    files = write_table(lines.select("file_name").distinct(), f"{ws}/files")
    raw = invoice_lines(spark, source_dir)
    deliver(f"{job_folder(spark, source_dir, 'landing_merge_report')}/raw", loaded, files)
    return merge_report(raw, loaded, rejected, files)


def _standing(raw: DataFrame, ws: str) -> DataFrame:
    """Value, cohort and segment of every customer by one state of the raw table."""
    cleaned = write_table(clean_transactions(raw), f"{ws}/cleaned")
    rfm = write_table(rfm_features(cleaned), f"{ws}/customer_features")
    segmented = rule_segments(rfm, population_medians(rfm))
    return segmented.join(first_purchase(cleaned), "customer_id", "left").select("customer_id", "frequency", "monetary", "cohort_month", "segment")


def correction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge corrected copies of loaded files; list the customers whose value, cohort or segment changes.

    The raw table before the merge stays readable: it is the one without the delivery.
    """
    ws, store = workspace(spark, source_dir, "correction_impact"), f"{job_folder(spark, source_dir, 'correction_impact')}/raw"
    lines, raw = redelivered_lines(spark, source_dir), invoice_lines(spark, source_dir)
    loaded, rejected = load_files(lines, f"{ws}/landed")
    write_table(rejected, f"{ws}/quarantine")
    deliver(store, loaded.withColumn("stock_code", F.nullif("stock_code", F.lit(""))), lines.select("file_name"))
    before, after = _standing(raw, f"{ws}/before"), _standing(raw_table(raw, store), f"{ws}/after")
    names = before.columns[1:]
    both = before.toDF("customer_id", *[f"{c}_before" for c in names]).join(
        after.toDF("customer_id", *[f"{c}_after" for c in names]), "customer_id", "full")
    same = F.lit(True)
    for c in names:
        same &= F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    return both.where(~same).select("customer_id", *[f"{c}_{x}" for c in names for x in ("before", "after")])
