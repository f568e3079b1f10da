"""Literal-row tests of the cleaning, cohort, feature and segment rules, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.numbers import money_short, round_half_even, shortest_text
from cohortlens.functions.segments import TIER_1, TIER_2, TIER_3
from cohortlens.functions.text import NOTE_WORDS, is_note_description, normalize_whitespace
from cohortlens.operators import clean as C
from cohortlens.operators import reports as P
from cohortlens.operators import rfm as R
from cohortlens.operators import segments as S
from cohortlens.operators.ordering import global_row_number
from cohortlens.operators.quantiles import approx_quantiles, exact_quantiles
from cohortlens.sources.storage import workspace
from cohortlens.sources.tables import RAW_SCHEMA

T0 = dt.datetime(2023, 1, 10, 9, 30)


def raw_rows(spark, rows):
    """Raw invoice rows; each tuple follows the raw schema."""
    return spark.createDataFrame(rows, RAW_SCHEMA)


def line(invoice, code="85123", desc="WHITE HEART", qty=1, ts=T0, price="1.250", cust=1, country="UK"):
    return (invoice, code, desc, qty, ts, Decimal(price), cust, country)


def test_whitespace_normalization(spark):
    df = spark.createDataFrame(
        [("  A\tB  C ",), ("X  Y",), ("P Q\nR",), ("   ",), ("plain",)], "d string"
    )
    got = [r[0] for r in df.select(normalize_whitespace(F.col("d"))).collect()]
    assert got == ["A B C", "X Y", "P Q R", "", "plain"]
    again = df.select(normalize_whitespace(normalize_whitespace(F.col("d")))).collect()
    assert [r[0] for r in again] == got


def test_every_note_word_is_found_anywhere_in_any_case(spark):
    # Made-up descriptions around each note word; the spaces of a phrase can be any whitespace.
    notes = [form for word in NOTE_WORDS for form in (word, f"12 {word.upper()}?", f"xd{word.title()}", word.replace(" ", "\t\u00a0"))]
    products = ["WET DAMSON MUG", "SOLD AS SEEN", "DESTROYER SHIP", "we", "", "RUST LANTERN"]
    df = spark.createDataFrame([(d, d in notes) for d in notes + products], "d string, note boolean")
    assert df.where(is_note_description(F.col("d")) != F.col("note")).collect() == []


def test_cleaning_rules(spark):
    rows = [
        line("1", code="post"), line("2", code="Post "), line("3", code=None),
        line("4", desc="Wet Damaged goods"), line("5", desc=None), line("c6", qty=-2),
        line("C7", qty=-1), line("8", cust=None), line("9", country="UK\r"),
        line("10", desc="  BLUE   MUG "), line("11", code="BANK CHARGES"), line("12", ts=None),
    ]
    got = {r["invoice"]: r for r in C.clean_transactions(raw_rows(spark, rows)).collect()}
    assert set(got) == {"2", "5", "c6", "C7", "9", "10", "12"}
    assert got["c6"]["is_return"] == 1 and got["C7"]["is_return"] == 1 and got["2"]["is_return"] == 0
    assert got["c6"]["line_revenue"] == Decimal("-2.500")
    assert got["9"]["country"] == "UK"
    assert got["10"]["description"] == "BLUE MUG"
    assert got["5"]["description"] is None


def test_rfm_recency_floors_and_frequency(spark):
    rows = [
        line("1", ts=dt.datetime(2023, 12, 8, 15, 0), cust=1),
        line("1", ts=dt.datetime(2023, 12, 8, 15, 0), cust=1),         # exact repeat counts twice
        line("C2", qty=-1, ts=dt.datetime(2023, 12, 9, 12, 50), cust=1),
        line("3", ts=dt.datetime(2023, 12, 9, 12, 50), cust=2),
        line("C4", qty=-1, ts=None, cust=3),                            # only a return, no date
        line("5", ts=dt.datetime(2023, 1, 1), qty=2, price="0.500", cust=4),
        line("C6", ts=dt.datetime(2023, 1, 2), qty=-2, price="0.500", cust=4),  # cancels to 0
    ]
    got = {r["customer_id"]: r for r in R.rfm_features(C.clean_transactions(raw_rows(spark, rows))).collect()}
    assert got[1]["recency"] == 1 and got[2]["recency"] == 1
    assert got[1]["frequency"] == 1 and got[3]["frequency"] == 0
    assert got[1]["return_rate"] == pytest.approx(1 / 3)
    assert got[3]["recency"] is None and got[3]["return_rate"] == 1.0
    assert got[4]["monetary"] == 0.0
    assert min(r["recency"] for r in got.values() if r["recency"] is not None) >= 1


def test_log_features_sign(spark):
    rfm = spark.createDataFrame([(1, 3, 2, -10.0, 0.5), (2, None, 0, 0.0, 0.0)],
                                "customer_id long, recency int, frequency long, monetary double, return_rate double")
    got = {r["customer_id"]: r for r in R.rfm_log_features(rfm).collect()}
    assert got[1]["monetary_log"] == pytest.approx(-math.log1p(10.0))
    assert got[2]["monetary_log"] == 0.0 and got[2]["recency_log"] is None


@pytest.mark.parametrize("values", [
    [1, 1, 1, 1, 1, 2, 3], [5.0], [2.0, 1.0], list(range(10)), [3, 3, 3, 3],
    list(np.random.default_rng(7).normal(size=1001)), list(np.random.default_rng(8).integers(0, 5, 4000)),
])
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    probs = [Fraction(1, 4), Fraction(1, 3), Fraction(1, 2), Fraction(2, 3), Fraction(3, 4)]
    got = exact_quantiles(df, "v", probs).first()
    ref = np.quantile(np.array(values, dtype=float), [float(p) for p in probs])
    for j, r in enumerate(ref):
        assert got[f"q{j}"] == pytest.approx(r, rel=1e-12, abs=1e-12)
    assert got["n"] == len(values)


def test_exact_quantiles_by_group(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(x)) for x in rng.normal(size=500)] + [("b", float(x)) for x in rng.integers(0, 3, 300)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [Fraction(1, 3), Fraction(2, 3)], by=["g"]).collect()}
    for g in ("a", "b"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["q0"] == pytest.approx(np.quantile(vals, 1 / 3))
        assert got[g]["q1"] == pytest.approx(np.quantile(vals, 2 / 3))


def test_approx_quantiles_rank_bound(spark):
    vals = np.random.default_rng(11).exponential(size=20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = approx_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    s = np.sort(vals)
    n = len(s)
    for j, p in enumerate([0.25, 0.5, 0.75]):
        lo = s[max(1, math.floor((p - 0.01) * n)) - 1]
        hi = s[min(n, math.ceil((p + 0.01) * n)) - 1]
        assert lo <= got[f"q{j}"] <= hi


def test_priority_tiers_edges_and_small_segments(spark):
    rows = [(i, "A", float(v)) for i, v in enumerate([1, 1, 1, 1, 1, 2, 3])]
    rows += [(100 + i, "B", float(v)) for i, v in enumerate([5, 5, 7])]          # 2 distinct -> tier 1
    rows += [(200 + i, "C", float(v)) for i, v in enumerate([10, 20, 30, 40])]    # n-1 = 3: edges on points
    seg = spark.createDataFrame(
        [(c, 1, 1, m, 0.0, s) for c, s, m in rows],
        "customer_id long, recency int, frequency long, monetary double, return_rate double, segment string",
    )
    got = {r["customer_id"]: r["priority_tier"] for r in S.priority_tier(seg).collect()}
    # both edges are 1: Tier 2 stays empty, which is not an error
    assert [got[i] for i in range(7)] == [TIER_3] * 5 + [TIER_1, TIER_1]
    assert {got[100], got[101], got[102]} == {TIER_1}
    assert [got[200 + i] for i in range(4)] == [TIER_3, TIER_3, TIER_2, TIER_1]


def test_segment_rule_branches(spark):
    med = spark.createDataFrame([(10.0, 2.0, 100.0)], "median_recency double, median_frequency double, median_monetary double")
    rfm = spark.createDataFrame([
        (1, 5, 3, 500.0, 0.25),     # high returns first
        (2, 10, 2, 100.0, 0.0),     # ties count as high / recent -> champions
        (3, 20, 1, 300.0, 0.0),     # high value, not recent -> at risk
        (4, 3, 1, 50.0, 0.1),       # low value, low frequency, recent -> new potential
        (5, 30, 1, 50.0, 0.0),      # otherwise
        (6, None, 5, 500.0, 0.0),   # null recency: both recency tests false
    ], "customer_id long, recency int, frequency long, monetary double, return_rate double")
    got = {r["customer_id"]: r["segment"] for r in S.rule_segments(rfm, med).collect()}
    assert got == {1: "Sleeping Dogs", 2: "Loyal/Champions", 3: "At Risk", 4: "New Potential",
                   5: "Sleeping Dogs", 6: "Sleeping Dogs"}


def test_risk_flag_threshold(spark):
    rfm = spark.createDataFrame([(1, 0.15), (2, 0.1500001), (3, 0.2)], "customer_id long, return_rate double")
    got = {r["customer_id"]: r["risk_highlight"] for r in S.risk_flag(rfm).collect()}
    assert got == {1: "Normal", 2: "Risiko Tinggi", 3: "Risiko Tinggi"}


def test_half_even_rounding_and_text(spark):
    df = spark.createDataFrame([(2.25,), (1.005,), (0.25,), (-0.35,), (86.8,), (5.0,)], "x double")
    got = df.select(round_half_even(F.col("x"), 1).alias("r"), shortest_text(round_half_even(F.col("x"), 1)).alias("t")).collect()
    # half to even on the scaled double, as numpy rounds: 2.25 -> 2.2, -0.35 -> -0.4
    ref = [float(np.round(v, 1)) for v in (2.25, 1.005, 0.25, -0.35, 86.8, 5.0)]
    assert [r["r"] for r in got] == ref == [2.2, 1.0, 0.2, -0.4, 86.8, 5.0]
    assert [r["t"] for r in got] == [repr(v) for v in ref]


def _py_money(x):
    if abs(x) >= 1_000_000:
        return f"£{x / 1_000_000:.1f}M"
    if abs(x) >= 1_000:
        return f"£{x / 1_000:.0f}K"
    return f"£{x:,.0f}"


def test_money_labels_match_python_formatting(spark):
    rng = np.random.default_rng(5)
    values = [0.5, 1.5, 2.5, -0.4, 999.5, 1000.0, 999_499.9, 999_500.0, 1_250_000.0, -2_345_678.9,
              14_550_000.0, 1234.5, 3.14159e9] + list(rng.normal(scale=3e6, size=200))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(money_short(F.col("x"))).collect()]
    assert got == [_py_money(float(v)) for v in values]


def test_monetary_bins_edges(spark):
    champs = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 110.0), (4, 60.0)], "customer_id long, monetary double")
    got = {r["customer_id"]: (r["bin"], r["bar_pct"]) for r in P.monetary_bins(champs).collect()}
    assert got[1] == (0, 2) and got[3] == (49, 100) and got[4][0] == 25
    same = spark.createDataFrame([(1, 5.0), (2, 5.0)], "customer_id long, monetary double")
    assert {r["bin"] for r in P.monetary_bins(same).collect()} == {49}


def test_global_row_number_is_dense_and_ordered(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), float(v)) for i, v in enumerate(rng.integers(0, 50, 3000))]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    path = workspace(spark, "literal-rows", "row_number_test") + "/sorted"
    got = global_row_number(df, [F.desc("v"), F.asc("id")], path).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["position"], r["id"]) for r in got) == [(i + 1, e[0]) for i, e in enumerate(expected)]
