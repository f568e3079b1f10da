"""Mixing a corpus to target weights of domains that are only known for some documents.

Classifiers trained on the labelled documents, one for each domain, give every document its
chance to belong to each, so a document counts for several domains in part. Each document then gets a
rate: how often it appears in the mixed corpus. The rates minimise the squared relative
error between the expected tokens of each domain and their targets, by projected gradient
steps from a rate of 1 for all. Each step is scaled by how far the documents that can still
move would carry the totals, so a few steps are enough.

A step only needs the total of each domain. Rates are never stored: a document's rate
follows from its chances and the short list of steps taken so far, so each step is one pass
over a narrow table that sends a few numbers to the driver.

A null text counts as empty: it has no tokens and moves no total. Rows that repeat a
document are mixed each on their own. With an empty table the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cohortlens.llm.ngram_classifier import SLICE_BYTES, NgramModel, chances, fit_ngram_model
from cohortlens.llm.stages import documents, stage
from cohortlens.llm.toxicity import training_texts
from cohortlens.llm.wordscan import NOT_SPACE, find_words, text_slices, texts_of_rows

#: The domains of the corpus: labels of low- and of high-quality text, and their target shares of tokens.
QUALITY = (0, 1)
QUALITY_TARGETS = (0.1, 0.9)
STEPS = 60
#: Error of every domain total, as a share of all tokens, at which the fit is done.
TOLERANCE = 1e-4


def fit_domains(docs: DataFrame, labels: DataFrame, label: str, domains: Sequence) -> list[NgramModel]:
    """A classifier for each of the values ``domains`` of the column ``label``; of two domains, only for the second."""
    asked = domains[1:] if len(domains) == 2 else domains
    return [
        fit_ngram_model(training_texts(docs, labels.select("doc_id", (F.col(label) == x).cast("int").alias("inside")), "inside"))
        for x in asked
    ]


def with_domains(docs: DataFrame, models: Sequence[NgramModel], text: str = "text",
                 steps: Sequence[np.ndarray] | None = None, least: float = 0.0) -> DataFrame:
    """A struct ``row`` of all columns, the tokens of the text and its chance for each domain.

    The chances of a document add up to one. A single model tells two domains apart. With
    ``steps`` the ``rate`` that follows from them is added in the same pass over the texts.
    """
    place = docs.columns.index(text)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(texts_of_rows(batches, place), slice_bytes=SLICE_BYTES):
            found = np.atleast_2d(chances(texts, *models))
            found = np.vstack([1 - found, found]) if len(models) == 1 else found / found.sum(0)
            batch = pa.RecordBatch.from_arrays([
                texts.rows.column("row"), pa.array(find_words(texts, NOT_SPACE).counts.astype(np.int64)),
                pa.FixedSizeListArray.from_arrays(pa.array(found.T.ravel()), len(found)).cast(pa.list_(pa.float64())),
            ], names=["row", "n_tokens", "domains"])
            yield batch if steps is None else batch.append_column("rate", pa.array(_rates(_matrix(batch), steps, least)))

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(read, StructType([
        rows.schema["row"], StructField("n_tokens", LongType()), StructField("domains", ArrayType(DoubleType())),
        *([] if steps is None else [StructField("rate", DoubleType())])]))


def _rates(domains: np.ndarray, steps: Sequence[np.ndarray], least: float) -> np.ndarray:
    rates = np.full(len(domains), max(1.0, least))
    for step in steps:
        rates = np.maximum(rates - domains @ step, least)
    return rates


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("domains").flatten().to_numpy().reshape(batch.num_rows, -1)


def domain_totals(
    rows: DataFrame, steps: Sequence[np.ndarray], least: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain under the rates that follow from ``steps``, and how a step moves them.

    Entry (i, j) of the second tells how far a step of one in domain i moves the total of j.
    Documents that stand at the least rate and that the last step pushed down do not move.
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            if batch.num_rows:
                tokens, domains = batch.column("n_tokens").to_numpy(), _matrix(batch)
                rates = _rates(domains, steps, least)
                free = (rates > least) | (domains @ steps[-1] < 0) if steps else np.ones(len(rates), bool)
                parts.append(np.vstack([(tokens * rates) @ domains, (domains * (tokens * free)[:, None]).T @ domains]))
        if parts:
            total = np.sum(parts, axis=0).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "total"])

    found = rows.select("n_tokens", "domains").mapInArrow(add_up, "place int, total double")
    sums = [x.total for x in found.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]
    size = int(np.sqrt(len(sums)))  # one row of totals above a square of size x size
    table = np.reshape(sums, (-1, max(size, 1)))
    return table[:1].ravel(), table[1:]


def fit_rates(rows: DataFrame, targets: Sequence[float], least: float = 0.0) -> list[np.ndarray]:
    """Gradient steps whose rates bring the domain totals to the target shares.

    ``rows`` has n_tokens and domains. No rate falls below ``least``. With a least rate of 0
    the size of the corpus stays as it is; with 1 or more nothing is dropped, and the corpus
    grows until the domain that is furthest above its target fits. A target that no document
    can serve is approached, not met.
    """
    weights = np.asarray(targets, float) / np.sum(targets)
    steps: list[np.ndarray] = []
    total = 0.0
    while len(steps) < STEPS:
        now, moved = domain_totals(rows, steps, least)
        if not now.sum():
            break
        if least >= 1:
            total = max(total, (now / np.maximum(weights, 1e-9)).max())
        else:
            total = total or now.sum()
        error = (now - weights * total) / total
        if np.abs(error).max() <= TOLERANCE:
            break
        steps.append(np.linalg.pinv(moved / total) @ error)
    return steps


def with_rates(rows: DataFrame, steps: Sequence[np.ndarray], least: float = 0.0) -> DataFrame:
    """``rows`` with the ``rate`` of each document."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("rate", pa.array(_rates(_matrix(batch), steps, least)))

    return rows.mapInArrow(add, StructType([*rows.schema, StructField("rate", DoubleType())]))


def copies(rate: str, doc_id: str):
    """Whole number of copies that is right on average; the id alone decides about the last one."""
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.col(doc_id)), F.lit(1_000_000)) / 1_000_000
    return (F.floor(rate) + (chance < F.col(rate) - F.floor(rate)).cast("long")).alias("copies")


def mixed(docs: DataFrame, labels: DataFrame, targets: Sequence[float] = QUALITY_TARGETS, least: float = 1.0,
          label: str = "quality", domains: Sequence = QUALITY) -> DataFrame:
    """The corpus mixed to target shares of domains: each document as often as its rate says, columns unchanged.

    The domains are values of the column ``label`` of ``labels``.
    """
    models = fit_domains(docs, labels, label, domains)
    # Only the numbers are stored. Reading the texts a second time costs less than a copy of them.
    narrow = stage(with_domains(docs.select("text"), models).select("n_tokens", "domains"), "domains")
    out = with_domains(docs, models, steps=fit_rates(narrow, targets, least), least=least)
    return out.select("row", copies("rate", "row.doc_id")).select(
        "row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    ).select("row.*")


def mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """For every document of the corpus its domain chances, its rate and its copies in the mix."""
    docs = documents(spark, tables)
    models = fit_domains(docs, documents(spark, tables, "labels"), "quality", QUALITY)
    rows = stage(with_domains(docs.select("doc_id", "text"), models).select("row.doc_id", "n_tokens", "domains"), "domains")
    return with_rates(rows, fit_rates(rows, QUALITY_TARGETS)).select(
        "doc_id", "n_tokens", F.col("domains")[1].alias("high_quality"), "rate", copies("rate", "doc_id")
    )
