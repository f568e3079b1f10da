"""A linear text classifier over character n-grams.

A text is the set of its n-grams of 4 and 5 bytes, lower-cased, hashed to a fixed number of
features. Each feature is scaled by its naive Bayes log-count ratio (how much more often
texts with label 1 hold it), and a logistic regression over the scaled features is fitted on
labelled texts. The model is one number per feature, so its size does not depend on the
corpus, and scoring is one pass without a shuffle over whole texts.

A null text counts as empty and gets the score of a text without n-grams. Where the training
rows do not hold both labels, every text gets the same score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.wordscan import LOWER, NOT_SPACE, Texts, text_slices

FEATURE_BITS = 18
#: Labelled texts that the classifier is fitted on, at most.
TRAINING_ROWS = 4000
#: Share of the training texts that must hold an n-gram before it counts.
LEAST_SHARE = 1 / 400
#: Size of the log-count ratio from which an n-gram counts; the others tell nothing and are most of them.
LEAST_RATIO = 0.7
STEPS = 100
RIDGE = 1e-5
#: Bytes of text whose n-grams are held at a time; they take up to 80 times as much memory.
SLICE_BYTES = 1 << 18
#: Features of training texts that the fit works on at a time.
BLOCK = 1 << 19

_PLAIN = np.where(NOT_SPACE, LOWER, 32).astype(np.uint64)


@dataclass
class NgramModel:
    weights: np.ndarray
    bias: float


def ngram_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of the texts and the text that each belongs to, in text order."""
    code = _PLAIN[texts.data]
    text = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(texts.offsets))
    pairs = (code[:-1] << np.uint64(8)) | code[1:]
    fours = (pairs[:-2] << np.uint64(16)) | pairs[2:]
    fives = (fours[:-1] << np.uint64(8)) | code[4:]
    keys = []
    for n, grams in ((4, fours), (5, fives)):
        if len(grams):
            hashed = ((grams + np.uint64(n << 56)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)
            owner = text[:len(grams)]
            keys.append(((owner << np.uint32(FEATURE_BITS)) | hashed.astype(np.uint32))[owner == text[n - 1:]])
    found = np.sort(np.concatenate(keys)) if keys else np.empty(0, np.uint32)
    if len(found):
        found = found[np.concatenate([[True], found[1:] != found[:-1]])]
    return found & np.uint32((1 << FEATURE_BITS) - 1), found >> np.uint32(FEATURE_BITS)


def _fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels, parts = [], []
    for texts in text_slices(batches, slice_bytes=SLICE_BYTES):
        features, text = ngram_features(texts)
        parts += [x.copy() for x in np.split(features, np.searchsorted(text, np.arange(1, len(texts))))]
        labels.append(texts.rows.column("label").to_numpy())
    if labels:
        model = _fit(np.concatenate(labels).astype(np.float32), parts)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])


def fit_ngram_model(labelled: DataFrame, text: str = "text", label: str = "label",
                    max_rows: int = TRAINING_ROWS) -> NgramModel:
    """Fit the classifier on rows with a text and a label of 0 or 1.

    At most ``max_rows`` rows are used; the caller chooses which when there are more. Rows
    without a label are left out. One task fits the model, and only its weights reach the driver.
    """
    found = (
        labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
        .where("label IS NOT NULL").limit(max_rows).mapInArrow(_fitted, "weights binary, bias double").collect()
    )
    if not found:
        return _fit(np.empty(0, np.float32), [])
    return NgramModel(np.frombuffer(found[0].weights, np.float32), found[0].bias)


def _fit(labels: np.ndarray, parts: list[np.ndarray]) -> NgramModel:
    n, size = len(labels), 1 << FEATURE_BITS
    ones = labels.sum()
    prior = float(np.log((ones + 0.5) / (n - ones + 1.0)))
    if not 0 < ones < n:
        return NgramModel(np.zeros(size, np.float32), prior)
    length = np.sqrt(np.maximum([len(x) for x in parts], 1))
    in_ones, in_all = np.zeros(size), np.zeros(size)
    for label, part in zip(labels, parts):  # a text holds each feature once
        in_ones[part] += label
        in_all[part] += 1
    ratio = np.log((in_ones + 1) / (ones + 2)) - np.log((in_all - in_ones + 1) / (n - ones + 2))
    ratio[(in_all < n * LEAST_SHARE) | (np.abs(ratio) < LEAST_RATIO)] = 0
    # Most features are not used. The others stand in one array, which the fit reads block by block.
    used = ratio != 0
    ends = np.cumsum([np.count_nonzero(used[part]) for part in parts])
    features = np.empty(ends[-1], np.uint32)
    for part, end in zip(parts, ends):
        kept = part[used[part]]
        features[end - len(kept):end] = kept
    blocks, first = [], 0
    while first < n:
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + BLOCK, "right")))
        counts = np.diff(ends[first:last], prepend=start)
        blocks.append((slice(first, last), features[start:ends[last - 1]], counts))
        first = last
    scale = ratio * 10

    def scores(weights: np.ndarray) -> np.ndarray:
        scaled, out = scale * weights, np.zeros(n)
        for rows, part, counts in blocks:
            filled = np.flatnonzero(counts)
            if len(filled):
                out[rows][filled] = np.add.reduceat(scaled[part], (np.cumsum(counts) - counts)[filled])
        return out / length

    def gradient(errors: np.ndarray) -> np.ndarray:
        out = np.zeros(size)
        for rows, part, counts in blocks:
            out += np.bincount(part, np.repeat((errors / length)[rows], counts), size)
        return scale * out

    direction = np.ones(size)
    for _ in range(8):  # the largest curvature bounds the step
        direction = gradient(scores(direction / np.linalg.norm(direction)))
    step = 1 / (np.linalg.norm(direction) / n / 4 + 0.25 + RIDGE)
    weights = ahead = np.zeros(size)
    bias = bias_ahead = prior
    pace = 1.0
    for _ in range(STEPS):
        errors = (1 / (1 + np.exp(-(scores(ahead) + bias_ahead))) - labels) / n
        new, new_bias = ahead - step * (gradient(errors) + RIDGE * ahead), bias_ahead - step * errors.sum()
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        push = (pace - 1) / new_pace
        ahead, bias_ahead = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias, pace = new, new_bias, new_pace
    return NgramModel((weights * ratio * 10).astype(np.float32), float(bias))


def chances(texts: Texts, *models: NgramModel) -> np.ndarray:
    """The chance of label 1 for each text; with several models, a row for each of them."""
    features, owner = ngram_features(texts)
    number = np.sqrt(np.maximum(np.bincount(owner, minlength=len(texts)), 1))
    found = [1 / (1 + np.exp(-(np.bincount(owner, x.weights[features], len(texts)) / number + x.bias))) for x in models]
    return found[0] if len(models) == 1 else np.stack(found)
