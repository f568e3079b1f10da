"""Expected purchases and value of each customer, from a purchase model fitted to all of them.

While a customer is active it buys at random moments at a rate of its own, and after each
purchase, the first included, it may leave for good. Rates are gamma-distributed over the
customers and chances to leave beta-distributed. The four parameters of the two distributions
are those under which the observed histories are most likely.

A history is three numbers: later purchases, days to the latest one, and days watched. Equal
histories are counted once, and a pass over these counts adds up the likelihood of many
parameter sets at a time, so the fit takes a few dozen short jobs whatever the number of customers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.quantiles import with_scalar_row

HISTORY = ["later", "latest", "watched"]
FORECAST_DAYS = 365
ROUNDS = 60
#: Step of the differences that slopes are taken from, in logarithms of the parameters.
STEP = 1e-3


class PurchaseModel(NamedTuple):
    """Shape and scale of the daily rates (gamma), and both shapes of the chances to leave (beta)."""

    rate_shape: float
    rate_days: float
    leave: float
    stay: float


def purchase_histories(cleaned: DataFrame) -> DataFrame:
    """Days with a purchase, later purchases, and days from the first purchase to the latest and to the last day of all."""
    days = cleaned.where("is_return = 0 AND invoice_date IS NOT NULL").select("customer_id", F.to_date("invoice_date").alias("day"))
    own = days.groupBy("customer_id").agg(F.countDistinct("day").alias("purchases"), F.min("day").alias("first"), F.max("day").alias("last"))
    return with_scalar_row(own, days.agg(F.max("day").alias("end"))).select(
        "customer_id", "purchases", (F.col("purchases") - 1).alias("later"),
        F.date_diff("last", "first").alias("latest"), F.date_diff("end", "first").alias("watched"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers (Stirling's series, from 8 on)."""
    x = np.asarray(x, float)
    below = sum(np.log(x + k) for k in range(8))
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.918938533204672742 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7) - below


def _parts(m: PurchaseModel, later: np.ndarray, latest: np.ndarray, watched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihoods of a history that ends active, and of one that ended with the latest purchase."""
    r, alpha, a, b = m
    beta = lambda p, q: log_gamma(p) + log_gamma(q) - log_gamma(p + q)
    common = log_gamma(r + later) - log_gamma(r) + r * np.log(alpha) - beta(a, b)
    active = common + beta(a, b + later + 1) - (r + later) * np.log(alpha + watched)
    left = common + beta(a + 1, b + later) - (r + later) * np.log(alpha + latest)
    return active, left


def mean_log_likelihood(histories: DataFrame, models: list[PurchaseModel]) -> np.ndarray:
    """The mean log-likelihood of the histories (later, latest, watched, n) under each model, in one pass."""

    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [batch[c].to_numpy(float) for c in HISTORY]
            sums = [float(np.logaddexp(*_parts(m, *x)) @ batch["n"].to_numpy(float)) for m in models]
            yield pd.DataFrame({"model": range(len(models)), "total": sums, "n": batch["n"].sum()})

    found = histories.mapInPandas(add_up, "model int, total double, n long").groupBy("model").agg(
        (F.sum("total") / F.sum("n")).alias("mean")).orderBy("model").collect()
    return np.array([x["mean"] for x in found])


def fit_purchase_model(histories: DataFrame) -> PurchaseModel:
    """The model of greatest likelihood for histories with their number ``n``, by Newton steps on the logarithms."""
    n, days = histories.agg(F.sum("n"), F.sum(F.col("n") * F.col("watched")) / F.sum("n")).first()
    at = np.log([1.0, max(days or 0, 1.0), 1.0, 3.0])
    model = lambda x: PurchaseModel(*np.exp(np.clip(x, -15, 15)).tolist())
    if not n:
        return model(at)
    unit = np.eye(4) * STEP
    pairs = [(i, j) for i in range(4) for j in range(i)]
    for _ in range(ROUNDS):
        around = [at, *(at + unit), *(at - unit), *(at + unit[i] + unit[j] for i, j in pairs), *(at - unit[i] - unit[j] for i, j in pairs)]
        value = mean_log_likelihood(histories, [model(x) for x in around])
        here, up, down = value[0], value[1:5], value[5:9]
        slope, bend = (up - down) / (2 * STEP), np.diag((up + down - 2 * here) / STEP**2)
        for (i, j), plus, minus in zip(pairs, value[9:15], value[15:]):
            bend[i, j] = bend[j, i] = (plus + minus - up[i] - up[j] - down[i] - down[j] + 2 * here) / (2 * STEP**2)
        # Along directions in which the likelihood does not bend down, the step follows the slope.
        size, axes = np.linalg.eigh(bend)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(size), 1e-7))
        step *= min(1, 3 / max(np.abs(step).max(), 1e-12))
        tries = [at + step * share for share in (1, 0.5, 0.2, 0.05, 0.01, 0.001)]
        reached = mean_log_likelihood(histories, [model(x) for x in tries])
        if reached.max() <= here + 1e-13:
            break
        at = tries[int(reached.argmax())]
        if np.abs(step).max() < 1e-6:
            break
    return model(at)


def _forecast(m: PurchaseModel, later: np.ndarray, latest: np.ndarray, watched: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Chance to be active, and expected purchases of the next ``days``.

    The mean over the chance to leave is a sum over points that crowd towards 0 and 1, where its
    density can grow without bound.
    """
    active, left = _parts(m, later, latest, watched)
    chance = 1 / (1 + np.exp(left - active))
    s = np.linspace(-4.5, 4.5, 361)
    push = np.pi * np.sinh(s)
    log_p, log_q = -np.logaddexp(0, -push), -np.logaddexp(0, push)
    p = np.exp(log_p)
    weight = m.leave * log_p[None] + (m.stay + later[:, None] + 1) * log_q[None] + np.log(np.cosh(s))[None]
    weight = np.exp(weight - weight.max(1, keepdims=True))
    shape = (m.rate_shape + later)[:, None]
    bought = -np.expm1(-shape * np.log1p(p[None] * days / (m.rate_days + watched)[:, None])) / np.maximum(p, 1e-300)[None]
    return chance, chance * (weight * bought).sum(1) / weight.sum(1)


def expected_purchases(histories: DataFrame, model: PurchaseModel, days: int = FORECAST_DAYS) -> DataFrame:
    """customer_id and purchases of the histories, with active_probability and expected_purchases."""

    def forecast(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                rows = batch.iloc[start:start + 2048]
                chance, expected = _forecast(model, *[rows[c].to_numpy(float) for c in HISTORY], days)
                yield rows[["customer_id", "purchases"]].assign(active_probability=chance, expected_purchases=expected)

    return histories.select("customer_id", "purchases", *HISTORY).mapInPandas(
        forecast, "customer_id long, purchases long, active_probability double, expected_purchases double")
