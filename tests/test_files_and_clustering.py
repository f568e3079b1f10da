"""Landing parser against Python's csv module, file round trips, clustering against numpy,
and the incremental cohort refresh against the batch cohort table."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from decimal import Decimal, InvalidOperation

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from cohortlens.operators import clustering as K
from cohortlens.plans import batch, ingest, runs
from cohortlens.sources import files as X
from cohortlens.sources import landing as L
from cohortlens.sources import raw_store
from cohortlens.sources.storage import workspace
from cohortlens.sources.tables import CLEANED_SCHEMA, RAW_SCHEMA, landing_lines
from retail_tables import data_dir


def _brute_parse(line_no, text):
    """Reference parse of one landing line with the csv module and plain Python checks."""
    text = text[:-1] if text.endswith("\r") else text
    if line_no == 1 or text == "":
        return None
    fields = next(csv.reader(io.StringIO(text)), [])
    if len(fields) != 8:
        return ("reject", "field_count")
    inv, code, desc, qty, date, price, cust, country = fields
    if not re.fullmatch(r"[+-]?\d+", qty) or not -2**31 <= int(qty) < 2**31:
        return ("reject", "quantity")
    if not re.fullmatch(r"[+-]?\d+(\.\d{1,3})?", price) or abs(Decimal(price)) >= 10**7:
        return ("reject", "price")
    ts = None
    if date != "":
        try:
            ts = dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S") if re.fullmatch(
                r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", date) else None
        except ValueError:
            ts = None
        if ts is None:
            return ("reject", "invoice_date")
    try:
        c = Decimal(cust) if cust.strip() != "" else None
        customer = int(c) if c is not None and c.is_finite() and c == c.to_integral_value() else None
    except InvalidOperation:
        customer = None
    return ("load", (inv, code, desc, int(qty), ts, Decimal(price).quantize(Decimal("0.001")), customer, country))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landing_parser_matches_csv_module(spark, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip("no such table folder")
    lines = landing_lines(spark, folder)
    parsed = {(r["file_name"], r["line_no"]): r for r in L.parse_landing(lines).collect()}
    for r in lines.collect():
        ref = _brute_parse(r["line_no"], r["line"])
        key = (r["file_name"], r["line_no"])
        if ref is None:
            assert key not in parsed
        elif ref[0] == "reject":
            assert parsed[key]["reason"] == ref[1], (r["line"], parsed[key]["reason"])
        else:
            got = parsed[key]
            assert got["reason"] is None, (r["line"], got["reason"])
            assert (got["invoice"], got["stock_code"], got["description"], got["quantity"],
                    got["invoice_date"], got["price"], got["customer_id"], got["country"]) == ref[1]


def test_landing_reasons_on_made_up_lines(spark):
    # made-up export lines for the test, one per branch
    rows = [
        ("f.csv", 1, L.HEADER), ("f.csv", 2, '1,A,"X, ""Y""",3,2023-12-01 10:00:00,1.5,26383.0,UK\r'),
        ("f.csv", 3, "2,A,B,12x,2023-12-01 10:00:00,1.5,,UK"), ("f.csv", 4, "3,A,B,1,2023-12-01 10:00:00,1.2345,,UK"),
        ("f.csv", 5, "4,A,B,1,31/02/2023 25:00,1.5,,UK"), ("f.csv", 6, "5,A,B,1,2023-12-01 10:00:00"),
        ("f.csv", 7, ""), ("f.csv", 8, "6,A,,1,,2,n/a,UK"), ("f.csv", 9, "7,A,B,1,2023-02-30 10:00:00,2,1.5,UK"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in L.parse_landing(df).collect()}
    assert set(got) == {2, 3, 4, 5, 6, 8, 9}
    assert got[2]["reason"] is None and got[2]["description"] == 'X, "Y"' and got[2]["customer_id"] == 26383
    assert [got[i]["reason"] for i in (3, 4, 5, 6, 9)] == ["quantity", "price", "invoice_date", "field_count", "invoice_date"]
    assert got[8]["reason"] is None and got[8]["description"] == "" and got[8]["invoice_date"] is None
    assert got[8]["customer_id"] is None


def test_utf16_tsv_round_trip_keeps_odd_text(spark):
    # made-up rows with commas, quotes, non-ASCII letters, trailing spaces and nulls
    rows = [
        ("C1", "Post ", 'MUG, "BIG"', -1, dt.datetime(2023, 1, 2, 3, 4, 5), Decimal("1.250"), 5, "Côte d'Ivoire", 1, Decimal("-1.250")),
        ("2", "85123", None, 2, None, Decimal("0.000"), 6, "", 0, Decimal("0.000")),
        ("3", "x", "ÄÖÜ ß 東京", 3, dt.datetime(2023, 1, 2), Decimal("2.500"), 7, "UK", 0, Decimal("7.500")),
    ]
    df = spark.createDataFrame(rows, CLEANED_SCHEMA)
    path = workspace(spark, "literal-rows", "tsv_round_trip") + "/tsv"
    X.write_utf16_tsv(df, path)
    back = X.read_utf16_tsv(spark, path, CLEANED_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    assert X.sniff_encoding(spark, path) == "UTF-16LE"  # also without a byte-order mark
    X.write_utf16_tsv(df, path + "_bom", bom=True)
    assert X.sniff_encoding(spark, path + "_bom") == "UTF-16BE"
    flexible = X.read_flexible(spark, path + "_bom", CLEANED_SCHEMA)
    assert sorted(flexible.collect()) == sorted(df.collect())
    X.write_csv(df, path + "_csv")
    # plain CSV cannot tell an empty text from a missing one: both read back as null
    as_csv = df.withColumn("country", F.when(F.col("country") != "", F.col("country")))
    assert sorted(X.read_flexible(spark, path + "_csv", CLEANED_SCHEMA).collect()) == sorted(as_csv.collect())


def _points(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0, 0, 0], [3, 3, 0, 0], [0, -3, 3, 1]], dtype=float)
    x = np.concatenate([c + rng.normal(scale=0.8, size=(n // 3, 4)) for c in centers])
    rows = [(i, *map(float, p)) for i, p in enumerate(x)]
    df = spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double, z_return_rate double")
    return df, x


def _numpy_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouettes_against_numpy(spark):
    df, x = _points(spark)
    assigned = K.assign(df, K.FIXED_CENTROIDS)
    labelled = df.join(assigned.select("customer_id", "cluster"), "customer_id")
    labels = np.array([r["cluster"] for r in labelled.orderBy("customer_id").collect()])
    ref = _numpy_silhouette(x, labels)
    exact = K.silhouette_exact(labelled, 3, block_rows=150).first()
    assert exact["silhouette"] == pytest.approx(ref, abs=1e-9)
    assert exact["customers"] == len(x)
    est = K.sampled_silhouette(labelled, K.FIXED_CENTROIDS, size=300, seed=3).first()
    assert abs(est["silhouette_estimate"] - ref) < 0.05


def test_clusterings_share_one_pass_over_the_pairs(spark):
    df, x = _points(spark, seed=6)
    near = F.col("z_recency") > 0
    labels = {"halves": near.cast("int"), "one_alone": F.when(F.col("customer_id") == 5, 3).otherwise(near.cast("int")), "single": F.lit(0)}
    # Every point twice, so that each has another at a distance of 0.
    twice = df.unionByName(df.withColumn("customer_id", F.col("customer_id") + 10_000)).withColumns(labels)
    rows = twice.collect()
    x = np.array([r[1:5] for r in rows])
    found = K.exact_silhouettes(twice, {"halves": 2, "one_alone": 5, "single": 1}, block_rows=70)
    for name, clusters in (("halves", 2), ("one_alone", 3)):
        assert found[name][:2] == (len(x), clusters)
        assert found[name][2] == pytest.approx(_numpy_silhouette(x, np.array([r[name] for r in rows])), abs=1e-9)
    assert found["single"] == (len(x), 1, None)
    assert K.silhouette_exact(twice.limit(0).withColumn("cluster", F.lit(0)), 2).collect() == [(0, 0, None)]


def test_lloyd_converges_to_a_fixed_point(spark):
    df, x = _points(spark, seed=4)
    fit = K.lloyd_many(df, [np.array(K.FIXED_CENTROIDS)])[0]
    c = fit["centroids"]
    lab = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
    for j in range(3):
        if (lab == j).any():
            assert np.allclose(c[j], x[lab == j].mean(0))
    assert fit["converged"]
    fits = K.kmeans_fit(df, [3], restarts=4, seed=1)[3]
    best = fits[0]
    assert all(n > 0 for n in best["sizes"])
    assert best["inertia"] <= min(f["inertia"] for f in fits) + 1e-9


def test_merge_replaces_delivered_files(spark):
    # made-up raw rows: a file delivered again with one row changed, one emptied, one new and one left alone
    schema = StructType(list(RAW_SCHEMA.fields)).add("source_file", "string")

    def row(inv, file, qty=1, country="UK"):
        return (inv, "85123", None, qty, dt.datetime(2023, 4, 3), Decimal("2.000"), 1, country, file)

    raw = spark.createDataFrame(
        [row("1", "a"), row("1", "a"), row("2", "a"), row("3", "b"), row("4", "c"), row("4", "c")], schema)
    lines = [("a", 1, L.HEADER), *[("a", k, f"{inv},85123,,{qty},2023-04-03 00:00:00,2,1,UK\r")
                                   for k, inv, qty in ((2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 2, 7), (6, 8, "12x"))],
             ("b", 1, L.HEADER), ("new", 1, L.HEADER), ("new", 2, "9,85123,,1,2023-04-03 00:00:00,2,1,UK")]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    loaded, rejected = ingest.load_files(lines, workspace(spark, "literal-rows", "merge") + "/landed")
    files = lines.select("file_name").distinct()
    store = workspace(spark, "literal-rows", "merge") + "/raw"
    held = lambda upto=None: sorted((r.source_file, r.invoice, r.quantity) for r in raw_store.raw_table(raw, store, upto).collect())
    before = held()
    monday = raw_store.deliver(store, loaded, files)
    after = [("a", "1", 1)] * 3 + [("a", "2", 7), ("c", "4", 1), ("c", "4", 1), ("new", "9", 1)]
    assert len(before) == 6 and held() == after
    raw_store.deliver(store, loaded, files)  # the same delivery again
    assert held() == after
    # the next day brings another file and an emptied one; the files of the day before stay
    tuesday = loaded.where("file_name = 'new'").withColumn("file_name", F.lit("newer"))
    raw_store.deliver(store, tuesday, spark.createDataFrame([("newer",), ("c",)], "file_name string"))
    assert held() == [x for x in after if x[0] != "c"] + [("newer", "9", 1)]
    assert held(monday) == after and len(raw_store.deliveries(spark, store)) == 3
    report = {r[0]: tuple(r[1:]) for r in ingest.merge_report(raw, loaded, rejected, files).collect()}
    assert report == {"a": (3, 4, 2, 1), "b": (1, 0, 0, 0), "new": (0, 1, 0, 0)}


def test_a_second_run_leaves_the_first_result_readable(spark, source_dir):
    first = batch.cohort_retention(spark, source_dir)
    second = batch.cohort_retention(spark, source_dir)
    assert sorted(first.collect()) == sorted(second.collect())


def test_sweeps_score_all_points(spark):
    points, x = _points(spark, seed=2)
    rows = runs.exact_sweep(points, ks=(2, 3), restarts=3).collect()
    for k in (2, 3):
        own = [r for r in rows if r.k == k]
        centres = np.array([r[3:7] for r in own])
        d2 = ((x[:, None] - centres[None]) ** 2).sum(2)
        labels = d2.argmin(1)
        assert [r.customers for r in own] == np.bincount(labels, minlength=k).tolist()
        assert own[0].inertia == pytest.approx(d2.min(1).sum())
        assert own[0].silhouette == pytest.approx(_numpy_silhouette(x, labels))
    assert {r.k for r in rows if r.is_best} == {3}
    assert [r.k for r in runs.sweep(points, ks=(2, 3), restarts=3).orderBy("squared_silhouette").collect()] == [2, 3]


def test_landing_lines_with_very_many_quotes(spark):
    # Made-up lines: 100,000 doubled quotes with commas between them, one quote too many, and only quotes.
    text = '"",' * 50_000
    lines = [f'1,A,"{text}",1,,1.5,7,UK', '1,A,B",1,,1.5,7,UK', '"' * 100_001]
    frame = spark.createDataFrame([("f", k + 2, x) for k, x in enumerate(lines)], "file_name string, line_no int, line string")
    got = {r.line_no: r for r in L.parse_landing(frame).collect()}
    assert got[2].reason is None and got[2].description == '",' * 50_000
    assert got[3].reason == got[4].reason == "field_count"


def test_texts_like_null_survive_the_tsv(spark):
    texts = ["NULL", "\\NULL", "\\\\NULL", "null", "NULL ", "", None, "a\tb", 'say "NULL"', "\\"]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = workspace(spark, "literal-rows", "tsv") + "/texts"
    X.write_utf16_tsv(frame, path)
    assert [x.text for x in X.read_utf16_tsv(spark, path, frame.schema).orderBy("id").collect()] == texts


def test_landing_seconds_returns_and_customer_numbers(spark):
    # Made-up lines: a second that no clock shows, two carriage returns, and a number that is not whole.
    line = "1,A,B,1,2023-01-02 10:00:{},1.5,{},UK{}"
    lines = [line.format("60", "7", ""), line.format("59", "7.0", "\r\r"), line.format("00", "26383.00000000001", "\r")]
    frame = spark.createDataFrame([("f", k + 2, x) for k, x in enumerate(lines)], "file_name string, line_no int, line string")
    got = {r.line_no: r for r in L.parse_landing(frame).collect()}
    assert got[2].reason == "invoice_date"
    assert (got[3].customer_id, got[3].country) == (7, "UK\r")
    assert (got[4].customer_id, got[4].country) == (None, "UK")


def test_starts_come_from_all_points(spark):
    points = spark.range(30_000).selectExpr("double(id) AS a", "double(id % 7) AS b")
    starts = K.kmeanspp_starts(points, ["a", "b"], [3] * 40, seed=1)
    assert all(s.shape == (3, 2) for s in starts)
    assert max(s[:, 0].max() for s in starts) > 29_000 and min(s[:, 0].min() for s in starts) < 1_000
