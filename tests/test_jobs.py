"""Results of jobs that no single SQL statement gives: estimates, fitted clusters, file reports and whole runs."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections import Counter, defaultdict
from decimal import Decimal
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import rows_by_key
from cohortlens.operators import asof, clean, companions, quantiles, summaries
from cohortlens.plans import batch, ingest, insights, runs
from cohortlens.sources.tables import CLEANED_SCHEMA, invoice_lines, landing_lines


@pytest.fixture(scope="module")
def cleaned(spark, source_dir):
    return batch.cleaned(spark, source_dir).cache()


def test_approximate_counts_are_close(spark, source_dir):
    exact, close = batch.import_profile(spark, source_dir).first(), batch.approx_import_profile(spark, source_dir).first()
    assert exact[:5] == close[:5] and abs(close.customers_estimate / exact.customers - 1) < 0.06
    cells = rows_by_key(batch.cohort_counts(spark, source_dir), 2)
    found = rows_by_key(batch.approx_cohort_counts(spark, source_dir), 2)
    assert cells.keys() == found.keys() and all(abs(found[k][0] - cells[k][0]) <= max(1, 0.06 * cells[k][0]) for k in cells)


def test_approximate_quantiles_keep_their_rank(spark):
    values = sorted(np.random.default_rng(1).lognormal(5, 2, 30_000).tolist())
    frame = spark.createDataFrame([(x,) for x in values], "value double")
    row = quantiles.approx_quantiles(frame, "value", [0.25, 0.5, 0.75]).first()
    for share, found in zip((0.25, 0.5, 0.75), row[1:]):
        assert abs(bisect_left(values, found) / len(values) - share) < 0.001


def test_approximate_features_follow_the_exact_ones(spark, source_dir):
    features = batch.features(spark, source_dir).collect()
    medians = batch.approx_population_medians(spark, source_dir).first()
    described = {x.stat: x for x in batch.approx_rfm_describe(spark, source_dir).collect()}
    for name in ("recency", "frequency", "monetary"):
        values = sorted(x[name] for x in features)
        middle = (values[(len(values) - 1) // 2], values[len(values) // 2])
        assert middle[0] <= medians[f"median_{name}"] <= middle[1] and medians[f"median_{name}"] == described["50%"][name]
        assert (described["min"][name], described["max"][name]) == (values[0], values[-1])
    exact = rows_by_key(batch.priority_tier(spark, source_dir), 1)
    found = rows_by_key(batch.approx_priority_tier(spark, source_dir), 1)
    # An approximate edge is a value itself, so at most the customer on each edge moves.
    assert exact.keys() == found.keys() and sum(exact[k] != found[k] for k in exact) <= 2 * len({x[0] for x in exact.values()})


def test_fitted_clusters_agree_with_their_profile(spark, source_dir):
    features = {x.customer_id: x for x in batch.features(spark, source_dir).collect()}
    customers = runs.segment_customers(spark, source_dir).collect()
    assert {x.customer_id for x in customers} == features.keys()
    assert all(x.monetary == pytest.approx(features[x.customer_id].monetary) for x in customers)
    profile = {x.cluster: x for x in runs.kmeans_cluster_profile(spark, source_dir).collect()}
    assert Counter(x.cluster for x in customers) == {k: x.customers for k, x in profile.items()}
    for k, x in profile.items():
        own = [features[c.customer_id] for c in customers if c.cluster == k]
        assert x.frequency == pytest.approx(np.mean([y.frequency for y in own]), abs=0.0051)
        assert {c.segment for c in customers if c.cluster == k} == {x.segment}
    plain = runs.kmeans_segments(spark, source_dir).collect()
    assert {(x.customer_id, x.cluster, x.segment) for x in plain} == {(x.customer_id, x.cluster, x.segment) for x in customers}
    best = runs.choose_k(spark, source_dir).first()
    swept = {x.k: x.squared_silhouette for x in runs.k_sweep(spark, source_dir).collect()}
    assert best.k in range(2, 9) and best.squared_silhouette == pytest.approx(max(swept.values()))


def test_file_report_adds_up(spark, source_dir):
    lines = landing_lines(spark, source_dir).collect()
    loaded = Counter(x.file_name for x in ingest.load_landing_files(spark, source_dir).collect())
    rejected = Counter((x.file_name, x.reason) for x in ingest.landing_rejects(spark, source_dir).collect())
    report = ingest.landing_file_report(spark, source_dir).collect()
    assert {x.file_name: x.lines for x in report} == Counter(x.file_name for x in lines)
    for x in report:
        reasons = {r: x[f"rejected_{r}"] for r in ("field_count", "quantity", "price", "invoice_date")}
        assert (x.loaded, x.rejected, x.data_lines) == (loaded[x.file_name], sum(reasons.values()), x.loaded + x.rejected)
        assert all(n == rejected[x.file_name, r] for r, n in reasons.items())


def test_whole_runs_write_every_table(spark, source_dir):
    n_raw, n_customers = ingest.append_landing_to_raw(spark, source_dir).count(), batch.features(spark, source_dir).count()
    nightly = {x.dataset: x.rows for x in runs.nightly_segmentation(spark, source_dir).collect()}
    assert nightly["raw"] == n_raw == invoice_lines(spark, source_dir).count() + nightly["landed_rows"]
    assert nightly["enriched_segments"] == nightly["customer_features"] >= n_customers and nightly["cluster_labels"] == 3
    board = {x.dataset: x.rows for x in runs.dashboard_refresh(spark, source_dir).collect()}
    assert board["kpi_summary"] == 1 and board["monetary_bins"] == board["champions_list"] == batch.champions_list(spark, source_dir).count()
    assert board["retention_heatmap"] >= batch.cohort_retention(spark, source_dir).count()


def test_corrections_explain_the_change_in_revenue(spark, source_dir):
    found = ingest.correction_impact(spark, source_dir).collect()
    again = ingest.correction_impact(spark, source_dir).collect()
    assert found and sorted(found, key=str) == sorted(again, key=str)
    changed = [(x.monetary_after or 0) - (x.monetary_before or 0) for x in found]
    report = ingest.landing_merge_report(spark, source_dir).agg(F.sum("rows_added") - F.sum("rows_replaced")).first()[0]
    assert report != 0 and any(changed) and all(x[1::2] != x[2::2] for x in found)


def line(customer, invoice, day, code="A", quantity=1, hour=0):
    return (invoice, code, None, quantity, dt.datetime(2023, 1, 1, hour) + dt.timedelta(day), Decimal("2.000"), customer, "UK",
            int(invoice.startswith("C")), Decimal(2 * quantity))


def test_returns_find_the_latest_sale(spark):
    # Made-up lines: two sales at one moment, one after the return, another product, and a return without a sale.
    lines = [line(1, "10", 0), line(1, "9", 3), line(1, "11", 3, "a"), line(1, "12", 9), line(1, "13", 4, "B"),
             line(1, "C1", 5, quantity=-2, hour=1), line(1, "C1", 5, "a", -1, hour=1), line(2, "C2", 5, quantity=-1), line(1, "C3", 3, quantity=-1)]
    found = {x.invoice: x for x in asof.return_origins(spark.createDataFrame(lines, CLEANED_SCHEMA)).collect()}
    assert (found["C1"].returned_quantity, found["C1"].sale_invoice, found["C1"].days_kept) == (3, "9", 2)
    assert (found["C3"].sale_invoice, found["C3"].days_kept) == ("9", 0)
    assert found["C2"][-3:] == (None, None, None) and len(found) == 3


def test_reorder_curve_counts_young_customers_while_watched(spark):
    # Made-up customers: two reorder after 5 and 20 days, one is watched for 10 days, one for none.
    lines = [line(1, "1", 0), line(1, "2", 5), line(2, "3", 0), line(2, "4", 20), line(3, "5", 10), line(4, "6", 20)]
    found = [tuple(x) for x in summaries.reorder_curve(spark.createDataFrame(lines, CLEANED_SCHEMA)).orderBy("days").collect()]
    assert found == [(5, 3, 1, pytest.approx(1 / 3)), (20, 1, 1, pytest.approx(1.0))]


def test_companion_products_read_the_lines_once(spark, source_dir):
    sales = clean.clean_transactions(invoice_lines(spark, source_dir).where("quantity > 0"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # with it, plans show what they share only once they have run
    try:
        plan = companions.companion_products(sales)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Scan parquet") == 1


def test_companions_of_odd_orders(spark):
    # made-up lines: an order without a number, one of only unnamed products, a product twice in an order, and a return
    lines = [("1", "a", 0), ("1", "B", 0), ("1", "A", 0), (None, "A", 0), (None, "b", 0), ("2", None, 0), ("3", "C", 0), ("C4", "C", 1)]
    found = companions.companion_products(spark.createDataFrame(lines, "invoice string, stock_code string, is_return int"))
    assert sorted(found.collect()) == [("A", 1, "B", 2, 1.0), ("B", 1, "A", 2, 1.0)]  # 2 - 2 * 2 / 4


def test_every_span_of_months_from_its_summaries(spark, source_dir, cleaned):
    orders = defaultdict(Decimal)
    for x in cleaned.where("is_return = 0 AND invoice_date IS NOT NULL").collect():
        orders[x.customer_id, x.invoice, x.invoice_date.date().replace(day=1)] += x.line_revenue
    found = insights.period_summary(spark, source_dir).collect()
    n_months = len({k[2] for k in orders})
    assert len(found) == n_months * (n_months + 1) // 2
    for x in found:
        inside = {k: v for k, v in orders.items() if x.first_month <= k[2] <= x.last_month}
        values, n = sorted(map(float, inside.values())), len(inside)
        assert (x.orders, x.revenue) == (n, sum(inside.values()))
        assert abs(x.customers_estimate / len({k[0] for k in inside}) - 1) <= 0.03
        assert values[max(floor(0.49 * n), 1) - 1] <= x.median_order_estimate <= values[ceil(0.51 * n) - 1]


def test_sketches_of_many_values_stay_close(spark):
    lines = spark.range(200_000).selectExpr(
        "string(id) AS invoice", "timestamp_ntz '2023-01-05 00:00:00' + make_dt_interval(int(id % 88)) AS invoice_date", "id % 70000 AS customer_id",
        "0 AS is_return", "CAST(pmod(xxhash64(id), 100000) AS DECIMAL(21,3)) AS line_revenue")
    for x in summaries.period_summary(summaries.monthly_summaries(lines)).collect():
        span = lines.where((F.col("invoice_date") >= F.lit(x.first_month)) & (F.col("invoice_date") < F.add_months(F.lit(x.last_month), 1)))
        n, low, customers = span.agg(
            F.count("*"), F.count_if(F.col("line_revenue") < x.median_order_estimate), F.countDistinct("customer_id")).first()
        assert x.orders == n and 0.49 <= low / n <= 0.51 and abs(x.customers_estimate / customers - 1) < 0.03
