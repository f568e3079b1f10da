"""Exact duplicates: texts that are equal once all ASCII white space is deleted.

Documents are grouped by a 128-bit content hash *and* by the text itself, so two texts
that only share their hash never meet in a group. The aggregate combines copies before the
shuffle, so a text with millions of copies moves once for each scan task. The groups then
carry two hashes back to their members in a join that Spark can split for a hot group.

The row that stays is the one with the longest original text (in code points), and of
those the one with the smallest id. A null text counts as empty and all empty texts are
one group. Rows that repeat a whole id are rows of their own: each is counted, and each
with the id that stays is kept. An empty table gives an empty result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.stages import documents

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Above every 64-bit id, so a length and an id fit one decimal number.
ID_RANGE = Decimal(10**20)

EXACT_COPY_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS body
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY body ORDER BY n_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY body ORDER BY n_points DESC, doc_id) AS kept,
       sha256(body) AS text_sha256
FROM texts
"""


def without_white_space(text: Column) -> Column:
    """The text without any ASCII white space; null gives the empty text."""
    out = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        out = F.replace(out, F.lit(character), F.lit(""))
    return out


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the document that stays for it and the size of its group."""
    body = without_white_space(F.col(text))
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.char_length(F.col(text)), F.lit(0)).alias("n_points"),
        body.alias("body"),
    ).withColumns({
        "content_hash": F.unhex(F.md5(F.col("body").cast("binary"))),
        "text_sha256": F.sha2(F.col("body").cast("binary"), 256),
    })
    # Longest text first, then smallest id, as one number that hash aggregation can update in place.
    rank = F.col("n_points").cast("decimal(10,0)") * F.lit(ID_RANGE) - F.col("doc_id").cast("decimal(20,0)")
    groups = (
        rows.groupBy("content_hash", "text_sha256", "body")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(rank).alias("best"),
             F.max("n_points").alias("most_points"))
        .select(
            "content_hash", "text_sha256", "group_size",
            (F.col("most_points").cast("decimal(10,0)") * F.lit(ID_RANGE) - F.col("best")).cast("long").alias("keep_id"),
        )
    )
    members = rows.select("doc_id", "content_hash", "text_sha256")
    return members.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = copy_groups(docs, doc_id, text).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs[doc_id].cast("long") == kept["_kept_id"], "left_semi")


def exact_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the corpus with the copy that stays for it."""
    return copy_groups(documents(spark, tables))
