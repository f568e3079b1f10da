"""The purchase model: parameters found again from simulated customers, forecasts against plain integration."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators import lifetime as L
from cohortlens.plans import batch, insights


def simulated(model, n, seed, days=700):
    """Histories of made-up customers, and what each buys in the year after."""
    rng = np.random.default_rng(seed)
    rows = []
    for rate, leave, start in zip(rng.gamma(model[0], 1 / model[1], n), rng.beta(*model[2:], n), rng.integers(0, days - 50, n)):
        at, watched, later, latest, next_year = 0.0, float(days - start), 0, 0.0, 0
        while rng.random() >= leave:
            at += rng.exponential(1 / rate)
            if at > watched + 365:
                break
            if at <= watched:
                later, latest = later + 1, at
            else:
                next_year += 1
        rows.append((later, latest, watched, next_year))
    return pd.DataFrame(rows, columns=["later", "latest", "watched", "next_year"])


def test_log_gamma():
    x = np.array([1e-3, 0.5, 1, 2, 7.3, 1000.5])
    assert L.log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-11, abs=1e-11)


def test_parameters_are_found_again_and_forecasts_hold(spark):
    true = L.PurchaseModel(0.9, 40.0, 0.8, 4.0)
    people = simulated(true, 20_000, 3)
    found = L.fit_purchase_model(spark.createDataFrame(people[L.HISTORY].assign(n=1)).repartition(8).cache())
    assert np.allclose(found, true, rtol=0.12)
    rows = spark.createDataFrame(people[L.HISTORY].assign(customer_id=range(len(people)), purchases=people["later"] + 1))
    forecast = L.expected_purchases(rows, found).toPandas()
    assert forecast["expected_purchases"].sum() == pytest.approx(people["next_year"].sum(), rel=0.04)


def test_forecast_equals_integration_over_rates_and_chances():
    model = L.PurchaseModel(1.4, 60.0, 1.7, 3.1)
    rate, leave = np.linspace(1e-6, 0.5, 4001)[:, None], np.linspace(1e-6, 1 - 1e-6, 3001)[None]
    density = rate ** (model[0] - 1) * np.exp(-model[1] * rate) * leave ** (model[2] - 1) * (1 - leave) ** (model[3] - 1)
    for later, latest, watched in ((0, 0, 300), (4, 200, 250), (9, 100, 400)):
        active = density * rate**later * (1 - leave) ** (later + 1) * np.exp(-rate * watched)
        left = density * rate**later * leave * (1 - leave) ** later * np.exp(-rate * latest)
        total = active.sum() + left.sum()
        bought = (active * (1 - np.exp(-rate * leave * 365)) / leave).sum() / total
        chance, expected = L._forecast(model, *[np.array([float(v)]) for v in (later, latest, watched)], 365)
        assert (chance[0], expected[0]) == (pytest.approx(active.sum() / total, rel=2e-3), pytest.approx(bought, rel=2e-3))


def test_every_buyer_has_a_value(spark, source_dir):
    found = {x.customer_id: x for x in insights.expected_lifetime_value(spark, source_dir).collect()}
    features = {x.customer_id: x for x in batch.features(spark, source_dir).collect()}
    assert found.keys() == {k for k, x in features.items() if x.frequency}
    for k, x in found.items():
        assert 0 <= x.active_probability <= 1 and x.expected_purchases >= 0 and 1 <= x.purchases <= features[k].frequency
        assert x.expected_value == pytest.approx(x.expected_purchases * features[k].monetary / x.purchases)
