"""Toxic documents, found by a character n-gram classifier trained on labelled texts.

A null text counts as empty and gets the score of a text without n-grams. Documents without
a label are scored like all others. Without labelled rows the score is the same for every
text, and below 0.5. Rows that repeat a document get the same score each, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortlens.llm.ngram_classifier import SLICE_BYTES, TRAINING_ROWS, NgramModel, chances, fit_ngram_model
from cohortlens.llm.stages import documents
from cohortlens.llm.wordscan import text_slices, texts_of_rows


def with_toxicity(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """A struct ``row`` of all columns of ``docs`` and the ``score`` of each, from 0 to 1."""
    place = docs.columns.index(text)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(texts_of_rows(batches, place), slice_bytes=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("row"), pa.array(chances(texts, model))], names=["row", "score"]
            )

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(score, StructType([rows.schema["row"], StructField("score", DoubleType())]))


def in_test_fold(doc_id: Column) -> Column:
    """A fifth of all ids, chosen by checksum, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                   max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts and labels outside the test fold: all, or ``max_rows`` picked by a hash of the id."""
    picked = (
        labels.where(~in_test_fold(F.col("doc_id")) & F.col(label).isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that the classifier scores below ``threshold``, unchanged."""
    model = fit_ngram_model(training_texts(docs, labels))
    return with_toxicity(docs, model).where(F.col("score") < threshold).select("row.*")


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document of the corpus."""
    docs = documents(spark, tables)
    model = fit_ngram_model(training_texts(docs, documents(spark, tables, "labels")))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "row.doc_id", in_test_fold(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
