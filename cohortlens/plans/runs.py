"""Whole jobs: the cohort reporting run, clustering runs, incremental refresh, nightly run
and dashboard refresh.

Every stage writes its table below the job's workspace and the next stage reads that
table, so any stage can be rerun alone from its input table, a lost executor never
recomputes earlier stages, and a rerun replaces the tables (overwrite, never append).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.operators import clean as C
from cohortlens.operators import clustering as K
from cohortlens.operators import cohort as H
from cohortlens.operators import reports as P
from cohortlens.operators import rfm as R
from cohortlens.operators import segments as S
from cohortlens.operators.quality import dq_checks
from cohortlens.plans import ingest
from cohortlens.plans.batch import features_of
from cohortlens.plans.exports import SEGMENT_FILE_SCHEMA, export_segments
from cohortlens.sources import files as X
from cohortlens.sources.storage import job_folder, list_dir_names, path_exists, read_parquet, workspace, write_table
from cohortlens.sources.tables import invoice_lines

RESTARTS = 10
K_RANGE = tuple(range(2, 9))
FINAL_K = 3


# ---------------------------------------------------------------- cohort reporting


def cohort_stages(raw: DataFrame, ws: str) -> dict[str, DataFrame]:
    """normalize -> clean -> first purchase -> cohort -> retention -> checks -> projection -> exports."""
    out: dict[str, DataFrame] = {}
    out["descriptions"] = write_table(C.normalize_descriptions(raw), f"{ws}/descriptions")
    out["cleaned"] = write_table(C.clean_transactions(raw), f"{ws}/cleaned")
    out["first_purchase"] = write_table(H.first_purchase(out["cleaned"]), f"{ws}/first_purchase")
    out["cohort"] = write_table(H.cohort_analysis(out["cleaned"]), f"{ws}/cohort")
    out["retention"] = write_table(H.cohort_retention(out["cohort"]), f"{ws}/retention")
    out["dq_checks"] = write_table(
        dq_checks(raw, out["cleaned"], out["cohort"], out["retention"]), f"{ws}/dq_checks"
    )
    out["rfm_source"] = C.rfm_source(out["cleaned"])  # a view of the cleaned table, not a copy
    out["rfm_source"].createOrReplaceTempView("vw_rfm_source")
    for name in ("cleaned", "cohort", "retention"):
        X.write_utf16_tsv(out[name], f"{ws}/export/{name}_tsv")
    return out


def retention_reporting_run(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = workspace(spark, source_dir, "retention_reporting_run")
    return cohort_stages(invoice_lines(spark, source_dir), ws)["retention"]


# ---------------------------------------------------------------- clustering


def _scaled_stage(cleaned: DataFrame, ws: str) -> tuple[DataFrame, DataFrame]:
    rfm = write_table(features_of(cleaned, ws), f"{ws}/customer_features")
    z = write_table(R.scaled_features(R.rfm_log_features(rfm)), f"{ws}/scaled_features")
    return rfm, z


def _best_fit(fits: list[dict]) -> dict:
    """Lowest inertia among fits whose clusters are all non-empty (fits come sorted)."""
    for f in fits:
        if all(n > 0 for n in f["sizes"]):
            return f
    return fits[0]


def segment_clusters(rfm: DataFrame, z: DataFrame, ws: str, k: int = FINAL_K,
                     restarts: int = RESTARTS, seed: int = 42) -> dict[str, DataFrame]:
    """Best-of-restarts k-means on z, clusters labelled by the rule on their rounded means."""
    z = z.persist()
    fit = _best_fit(K.kmeans_fit(z, [k], restarts=restarts, seed=seed)[k])
    assigned = write_table(K.assign(z, [tuple(c) for c in fit["centroids"]]), f"{ws}/assignment")
    profile = K.cluster_profile(assigned, rfm)
    labels = write_table(K.cluster_labels(profile, R.population_medians(rfm)), f"{ws}/cluster_labels")
    customers = assigned.join(F.broadcast(labels.select("cluster", "segment")), on="cluster")
    z.unpersist()
    return {"assignment": assigned, "labels": labels, "customers": customers}


def kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = workspace(spark, source_dir, "kmeans_segments")
    rfm, z = _scaled_stage(C.clean_transactions(invoice_lines(spark, source_dir)), ws)
    out = segment_clusters(rfm, z, ws)
    return out["customers"].select("customer_id", "cluster", "segment")


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines -> cleaned -> features -> clusters -> segments -> segment file."""
    ws = workspace(spark, source_dir, "segment_customers")
    cleaned = write_table(C.clean_transactions(invoice_lines(spark, source_dir)), f"{ws}/cleaned")
    rfm, z = _scaled_stage(cleaned, ws)
    out = segment_clusters(rfm, z, ws)
    customers = rfm.join(out["customers"].select("customer_id", "cluster", "segment"), on="customer_id")
    seg_file = customers.select(
        "customer_id", "recency", "frequency", "monetary", "return_rate", "cluster", "segment"
    )
    X.write_csv(seg_file.repartition("customer_id").sortWithinPartitions("customer_id"),
                f"{ws}/segment_file")
    return seg_file


def kmeans_cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded means, size, segment and mean scaled vector of each fitted customer cluster."""
    ws = workspace(spark, source_dir, "kmeans_cluster_profile")
    rfm, z = _scaled_stage(C.clean_transactions(invoice_lines(spark, source_dir)), ws)
    out = segment_clusters(rfm, z, ws)
    members = out["assignment"].select("customer_id", "cluster").join(z, "customer_id")
    centres = members.groupBy("cluster").agg(*[F.avg(x).alias(x.replace("z_", "c_")) for x in R.Z_COLUMNS])
    return out["labels"].join(centres, "cluster")


def squared_silhouette(z: DataFrame, fit: dict) -> float | None:
    """Mean silhouette over all customers with squared distances, in one pass over the data."""
    if sum(n > 0 for n in fit["sizes"]) < 2:
        return None
    labelled = z.select(
        array_to_vector(F.array(*R.Z_COLUMNS)).alias("features"),
        K.nearest_centroid(R.Z_COLUMNS, fit["centroids"])[0].cast("double").alias("prediction"),
    )
    return ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(labelled)


def sweep(z: DataFrame, ks=K_RANGE, restarts: int = RESTARTS, seed: int = 42) -> DataFrame:
    """Per k: inertia and silhouette of the best of all restarts, both over all customers."""
    z = z.persist()
    fits = K.kmeans_fit(z, ks, restarts=restarts, seed=seed)
    rows = []
    for k in ks:
        best = _best_fit(fits[k])
        rows.append((k, float(best["inertia"]), squared_silhouette(z, best), restarts,
                     int(best["rounds"]), bool(best["converged"])))
    z.unpersist()
    return z.sparkSession.createDataFrame(
        rows, "k int, inertia double, squared_silhouette double, restarts int, rounds int, converged boolean"
    )


def exact_sweep(z: DataFrame, ks=K_RANGE, restarts: int = RESTARTS, seed: int = 42) -> DataFrame:
    """Per k and cluster of the best fit: centroid and size, with the fit's inertia and exact silhouette.

    The silhouettes take plain distances between all pairs, once for all fits, so their cost grows
    with the square of the customers; ``sweep`` is the linear way for large customer bases.
    """
    z = z.persist()
    best = {k: _best_fit(fits) for k, fits in K.kmeans_fit(z, ks, restarts=restarts, seed=seed).items()}
    clusters = {f"cluster_{k}": K.nearest_centroid(R.Z_COLUMNS, fit["centroids"])[0] for k, fit in best.items()}
    found = K.exact_silhouettes(z.withColumns(clusters), {f"cluster_{k}": k for k in best})
    scores = {k: found[f"cluster_{k}"][2] for k in best}
    rows = [(k, j, n, *map(float, c), float(fit["inertia"]), scores[k])
            for k, fit in best.items() for j, (c, n) in enumerate(zip(fit["centroids"], fit["sizes"])) if n]
    z.unpersist()
    known = {k: s for k, s in scores.items() if s is not None}
    best_k = max(known, key=lambda k: (known[k], -k)) if known else None
    return z.sparkSession.createDataFrame(
        [(*row, row[0] == best_k) for row in rows],
        "k int, cluster int, customers long, c_recency double, c_frequency double, c_monetary double, "
        "c_return_rate double, inertia double, silhouette double, is_best boolean",
    )


def silhouette_by_k(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = workspace(spark, source_dir, "silhouette_by_k")
    _, z = _scaled_stage(C.clean_transactions(invoice_lines(spark, source_dir)), ws)
    return exact_sweep(z)


def k_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = workspace(spark, source_dir, "k_sweep")
    _, z = _scaled_stage(C.clean_transactions(invoice_lines(spark, source_dir)), ws)
    return write_table(sweep(z), f"{ws}/sweep").orderBy("k")


def choose_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k of 2..8 with the highest silhouette (ties: the smaller k)."""
    ws = workspace(spark, source_dir, "choose_k")
    _, z = _scaled_stage(C.clean_transactions(invoice_lines(spark, source_dir)), ws)
    table = write_table(sweep(z), f"{ws}/sweep")
    return table.orderBy(F.desc_nulls_last("squared_silhouette"), "k").limit(1)


# ---------------------------------------------------------------- incremental cohort table


def batch_contributions(raw: DataFrame, batch_col: str = "loaded_at") -> DataFrame:
    """Each batch's own customer-month contribution, keyed by its load day.

    One pass over the rows: every batch contributes only through its own rows, so the
    per-batch aggregates can be prepared together and merged one batch at a time.
    """
    cleaned = C.clean_transactions(raw.withColumn("_batch", F.to_date(batch_col)), keep=("_batch",))
    return (
        cleaned.where(F.col("invoice_date").isNotNull())
        .groupBy("_batch", "customer_id", H.month_start(F.col("invoice_date")).alias("activity_month"))
        .agg(
            F.sum("line_revenue").cast("decimal(31,3)").alias("monthly_revenue"),
            F.min(F.when(F.col("is_return") == 0, F.col("invoice_date"))).alias("first_sale_ts"),
        )
    )


_STATE_COLUMNS = ["customer_id", "activity_month", "monthly_revenue", "first_sale_ts"]
_LOG_COLUMNS = ["_batch", "customer_id", "activity_month", "monthly_revenue", "cohort_month", "cohort_index"]
CHUNK_DAYS = 32


def _merge_state(previous: DataFrame | None, contrib: DataFrame) -> DataFrame:
    """Customer-month state (revenue so far, earliest sale in the month) after some batches."""
    merged = contrib.select(*_STATE_COLUMNS)
    if previous is not None:
        merged = previous.select(*_STATE_COLUMNS).unionByName(merged)
    return merged.groupBy("customer_id", "activity_month").agg(
        F.sum("monthly_revenue").cast("decimal(31,3)").alias("monthly_revenue"),
        F.min("first_sale_ts").alias("first_sale_ts"),
    )


def _cohort_rows(state: DataFrame) -> DataFrame:
    """The cohort table of a customer-month state: cohort month and index, cohort_index >= 0."""
    first_sale = F.min("first_sale_ts").over(Window.partitionBy("customer_id"))
    cohort = H.month_start(first_sale)
    return (
        state.withColumn("cohort_month", cohort)
        .withColumn("cohort_index", H.month_index(F.col("activity_month"), F.col("cohort_month")))
        .where(F.col("cohort_index") >= 0)
        .select("customer_id", "cohort_month", "activity_month", "monthly_revenue", "cohort_index")
    )


def restated_rows(previous: DataFrame | None, contrib: DataFrame) -> DataFrame:
    """Rows each batch of a chunk restates: one row per customer-month whose values change.

    A batch restates the months it adds revenue to, and - when it moves a customer's cohort
    month (a first or an earlier sale) - every month of that customer, since every cohort
    index changes. Only customers present in the chunk are read from the previous state.
    Running values come from windows over each customer's batches, so no batch is applied
    as a separate job.
    """
    base_batch = F.lit(None).cast("date")
    events = contrib.select("_batch", *_STATE_COLUMNS)
    if previous is not None:
        touched = contrib.select("customer_id").distinct()
        events = previous.join(touched, "customer_id", "left_semi").select(
            base_batch.alias("_batch"), *_STATE_COLUMNS
        ).unionByName(events)
    events = events.repartition("customer_id")
    by_batch = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("_batch"))
    running = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Cohort month of each customer after each of its batches, and whether the batch moved it.
    cohorts = (
        events.groupBy("customer_id", "_batch").agg(F.min("first_sale_ts").alias("_sale"))
        .withColumn("cohort_month", H.month_start(F.min("_sale").over(running)))
        .withColumn("_before", F.lag("cohort_month").over(by_batch))
        .withColumn("_moved", F.col("_batch").isNotNull()
                    & ~F.col("cohort_month").eqNullSafe(F.col("_before")))
        .where(F.col("_batch").isNotNull())
        .select("customer_id", "_batch", "cohort_month", "_moved")
    )
    # Revenue of each customer-month after each batch that touches it.
    month_running = Window.partitionBy("customer_id", "activity_month").orderBy(
        F.asc_nulls_first("_batch")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = events.select(
        "customer_id", "activity_month", F.col("_batch").alias("_seen"),
        F.sum("monthly_revenue").over(month_running).cast("decimal(31,3)").alias("monthly_revenue"),
    )
    moved = cohorts.where("_moved").select("customer_id", "_batch", "cohort_month")
    # Months a batch adds revenue to, for batches that keep the cohort month.
    added = (
        months.where(F.col("_seen").isNotNull())
        .join(moved.select("customer_id", F.col("_batch").alias("_seen")), ["customer_id", "_seen"], "left_anti")
        .join(cohorts.select("customer_id", F.col("_batch").alias("_seen"), "cohort_month"),
              ["customer_id", "_seen"])
        .select(F.col("_seen").alias("_batch"), "customer_id", "activity_month", "monthly_revenue",
                "cohort_month")
    )
    # Every month known so far of a customer whose cohort month moved, at its latest revenue.
    restated = (
        moved.join(months, "customer_id")
        .where(F.col("_seen").isNull() | (F.col("_seen") <= F.col("_batch")))
        .groupBy("_batch", "customer_id", "activity_month")
        .agg(
            # the previous state (no batch) is older than every batch
            F.max_by("monthly_revenue", F.coalesce(F.unix_date("_seen"), F.lit(-(1 << 30)))).alias("monthly_revenue"),
            F.first("cohort_month").alias("cohort_month"),
        )
    )
    return added.unionByName(restated).withColumn(
        "cohort_index", H.month_index(F.col("activity_month"), F.col("cohort_month"))
    ).select(*_LOG_COLUMNS)


_LOAD_TIME = "%Y%m%dT%H%M%S%f"


def _finished_chunks(spark: SparkSession, store: str) -> list[str]:
    """Folders of the chunks whose state was written completely, in order of load time."""
    return [name for name in list_dir_names(spark, store) if path_exists(spark, f"{store}/{name}/state/_SUCCESS")]


def refresh_cohort_table(raw: DataFrame, store: str, batch_col: str = "loaded_at",
                         chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Apply the rows of ``raw`` loaded since the last run, one batch per calendar day, in order.

    Only rows with a later ``batch_col`` than all applied ones are read, so a second load on
    a day already applied counts as well. They are cleaned and added up once for all batches.
    Batches are applied in chunks of up to ``chunk_days`` days. Each chunk has a folder named
    by its latest load time, with the rows that every batch restates (``log``) and the
    customer-month state after it (``state``). The cohort table after any batch is the latest
    logged row of each customer-month up to that batch (``cohort_table_as_of``). A restart
    goes on after the last finished chunk.
    """
    spark = raw.sparkSession
    finished = _finished_chunks(spark, store)
    previous = spark.read.parquet(f"{store}/{finished[-1]}/state") if finished else None
    if finished:
        raw = raw.where(F.col(batch_col) > F.lit(dt.datetime.strptime(finished[-1].split("-")[0], _LOAD_TIME)))
    days = raw.groupBy(F.to_date(batch_col).alias("day")).agg(F.max(batch_col).alias("latest")).orderBy("day").collect()
    if days:
        contributions, loads = batch_contributions(raw, batch_col), f"{store}/loads-{uuid.uuid4().hex}"
        # A batch belongs to the chunk after all those that end before its day.
        ends = F.array(*[F.lit(x["day"]) for x in days[chunk_days - 1::chunk_days]]).cast("array<date>")
        chunk_of = F.size(F.filter(ends, lambda end: end < F.col("_batch")))
        # In the order of load days, so that each chunk's part is in few files.
        contributions.withColumn("_chunk", chunk_of).orderBy("_batch", "customer_id").write.partitionBy("_chunk").parquet(loads)
    for i in range(0, len(days), chunk_days):
        group = days[i:i + chunk_days]
        chunk = f"{store}/{group[-1]['latest'].strftime(_LOAD_TIME)}-{uuid.uuid4().hex[:8]}"
        # Read as a table of its own, so that joins are planned by its size and not by that of all loads.
        contrib = read_parquet(spark, f"{loads}/_chunk={i // chunk_days}", contributions.schema)
        applied = F.lit(group[-1]["latest"]).alias("_applied")
        write_table(restated_rows(previous, contrib).select("*", applied), f"{chunk}/log")
        previous = write_table(_merge_state(previous, contrib), f"{chunk}/state")
    if previous is None:
        return H.cohort_analysis(C.clean_transactions(raw.limit(0)))
    return _cohort_rows(previous)


def cohort_table_as_of(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """The stored cohort table after the batch of ``day``: the latest logged row per customer-month."""
    logs = [f"{store}/{chunk}/log" for chunk in _finished_chunks(spark, store)]
    if not logs:
        raise ValueError(f"no finished batches in {store}")
    log = spark.read.parquet(*logs).where(F.col("_batch") <= F.lit(day))
    latest = log.groupBy("customer_id", "activity_month").agg(
        F.max_by(F.struct("cohort_month", "monthly_revenue", "cohort_index"), F.struct("_batch", "_applied")).alias("_row")
    )
    return latest.where(F.col("_row.cohort_index") >= 0).select(
        "customer_id", F.col("_row.cohort_month").alias("cohort_month"), "activity_month",
        F.col("_row.monthly_revenue").alias("monthly_revenue"),
        F.col("_row.cohort_index").alias("cohort_index"),
    )


def incremental_cohort_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = invoice_lines(spark, source_dir).where(F.col("loaded_at").isNotNull())
    return refresh_cohort_table(raw, f"{job_folder(spark, source_dir, 'incremental_cohort_refresh')}/chunks")


# ---------------------------------------------------------------- nightly and dashboard


def _manifest(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(i + 1, name, int(df.count())) for i, (name, df) in enumerate(tables.items())]
    return spark.createDataFrame(rows, "step int, dataset string, rows long")


def nightly_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load new files, merge them into the raw table, then every downstream stage in order.

    Returns one row per stage table written, with its row count.
    """
    ws = workspace(spark, source_dir, "nightly_segmentation")
    raw, loaded, rejected = ingest.merge_landing(spark, source_dir, "nightly_segmentation")
    stages = cohort_stages(raw, f"{ws}/cohort_run")
    rfm, z = _scaled_stage(stages["cleaned"], f"{ws}/segments")
    clusters = segment_clusters(rfm, z, f"{ws}/segments")
    seg = rfm.join(clusters["customers"].select("customer_id", "segment"), on="customer_id")
    X.write_csv(seg.select(*SEGMENT_FILE_SCHEMA.fieldNames()).repartition("customer_id")
                .sortWithinPartitions("customer_id"), f"{ws}/segment_file")
    enriched = export_segments(
        S.enriched_segments(X.read_csv(spark, f"{ws}/segment_file", SEGMENT_FILE_SCHEMA)),
        f"{ws}/enriched_file",
    )
    return _manifest(spark, {
        "landed_rows": loaded, "quarantined_lines": rejected, "raw": raw,
        "cleaned": stages["cleaned"], "cohort": stages["cohort"], "retention": stages["retention"],
        "dq_checks": stages["dq_checks"], "customer_features": rfm, "scaled_features": z,
        "cluster_labels": clusters["labels"], "enriched_segments": enriched,
    })


def dashboard_data(segmented: DataFrame, retention: DataFrame, ws: str) -> dict[str, DataFrame]:
    """Every data set of the dashboard, written under ``ws``."""
    seg_rev = write_table(P.segment_revenue(segmented), f"{ws}/segment_revenue")
    champions = write_table(P.champions_list(segmented, ws), f"{ws}/champions_list")
    return {
        "retention_heatmap": write_table(H.retention_heatmap(retention), f"{ws}/retention_heatmap"),
        "segment_revenue": seg_rev,
        "segment_labels": write_table(P.segment_labels(seg_rev), f"{ws}/segment_labels"),
        "champions_list": champions,
        "monetary_bins": write_table(P.monetary_bins(champions), f"{ws}/monetary_bins"),
        "kpi_summary": write_table(P.kpi_summary(segmented, retention), f"{ws}/kpi_summary"),
        "scatter_points": write_table(S.scatter_points(segmented), f"{ws}/scatter_points"),
    }


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all dashboard data sets from the cleaned lines; one manifest row per data set."""
    ws = workspace(spark, source_dir, "dashboard_refresh")
    cleaned = write_table(C.clean_transactions(invoice_lines(spark, source_dir)), f"{ws}/cleaned")
    retention = write_table(H.cohort_retention(H.cohort_analysis(cleaned)), f"{ws}/retention")
    rfm = write_table(features_of(cleaned, ws), f"{ws}/customer_features")
    segmented = write_table(S.rule_segments(rfm, R.population_medians(rfm)), f"{ws}/segments")
    return _manifest(spark, dashboard_data(segmented, retention, f"{ws}/dashboard"))
