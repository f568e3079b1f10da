"""Boilerplate lines that recur across documents, also where some fields vary.

Lines are parsed by a tree of fixed depth, as log lines are: first by their number of
words, then by their leading words, with every word that holds a digit taken as a variable
field. The template of a line is the larger part of its words: those that most documents of
the leaf have at the same place. All other places are variable, however common their values
are. Lines with the same template belong together, and where a template occurs in enough
documents only its first line stays.

A line that several documents have word for word is dropped from the second of them on,
whatever its length. A template with variable fields goes from a fixed number of documents on,
in a corpus of any size, so a line that is dropped stays dropped as the corpus grows. In short lines only words with digits can vary:
"History of France" and "History of Spain" are headings of their own.

The leaf counts come first, so only lines of leaves that recur at all are compared. Equal
lines are added up before their words are, so a line that stands in a third of all
documents weighs as much as any other. No leaf is ever collected in one place.

Lines of fewer than three words, and lines whose template is mostly variable, always stay.
A null text stays null. A line that a document repeats counts once for it, and the first
line is that of the smallest id. Rows that repeat a whole document count as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.llm.stages import documents, stage
from cohortlens.llm.wordscan import NOT_SPACE, Texts, Words, find_words, mix, text_slices, word_hashes

LEADING_WORDS = 2
LEAST_WORDS = 3
#: Documents that a word must stand in at its place, and a template in all.
LEAST_DOCUMENTS = 4
#: Share of the words of a line that are its template, and words below which it is the whole line.
LEAST_FIXED, SHORT_WORDS = 0.6, 6

_NOT_BREAK = np.arange(256) != 10
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)


def _lines(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of the texts, the word hashes, these with variable words as 0, where those of each line lie, and its leaf."""
    lines, words = find_words(texts, _NOT_BREAK), find_words(texts, NOT_SPACE)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[texts.data])])
    exact = word_hashes(texts, words)
    hashes = np.where(digits[words.end] > digits[words.start], np.uint64(0), exact)
    first, end = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    chosen = np.flatnonzero(end - first >= LEAST_WORDS)
    first, end = first[chosen], end[chosen]
    leaf = (end - first).astype(np.uint64)
    for k in range(LEADING_WORDS):
        leaf = mix(leaf + hashes[first + k])
    return lines, chosen, exact, hashes, np.stack([first, end]), leaf.view(np.int64)


def _whole(word: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of all words of each line, the words of all lines, and where those of each line begin."""
    sizes = end - first
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    word = word[np.repeat(first, sizes) + place]
    mixed = mix(word + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.add.reduceat(mixed, offsets[:-1]) if len(first) else np.zeros(0, np.uint64), word, offsets


def _whole_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaf and hash of each line, word for word, and its place."""
    for texts in text_slices(batches):
        lines, chosen, exact, _, (first, end), leaf = _lines(texts)
        text = np.searchsorted(texts.offsets[1:], lines.start[chosen], "right")
        yield pa.RecordBatch.from_arrays([
            pa.array(leaf), pa.array(_whole(exact, first, end)[0].view(np.int64)), texts.rows.column("doc_id").take(pa.array(text)),
            texts.rows.column("text_key").take(pa.array(text)), pa.array((chosen - lines.first[text]).astype(np.int32)),
        ], names=["leaf", "whole", "doc_id", "text_key", "line"])


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches):
        lines, chosen, _, hashes, (first, end), leaf = _lines(texts)
        whole, word, offsets = _whole(hashes, first, end)
        text = np.searchsorted(texts.offsets[1:], lines.start[chosen], "right")
        yield pa.RecordBatch.from_arrays([
            pa.array(leaf), texts.rows.column("doc_id").take(pa.array(text)), texts.rows.column("text_key").take(pa.array(text)),
            pa.array((chosen - lines.first[text]).astype(np.int32)), pa.array(whole.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array((word >> np.uint64(32)).astype(np.uint32).view(np.int32))),
        ], names=["leaf", "doc_id", "text_key", "line", "whole", "words"])


def recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, text_key, lines): the lines to drop from each document that has any.

    ``docs`` has doc_id, text and text_key, which tells texts with the same id apart. A
    template must occur in ``least_documents``.
    """
    whole_lines = stage(docs.select("doc_id", "text", "text_key").mapInArrow(
        _whole_lines, "leaf long, whole long, doc_id long, text_key long, line int"), "whole-lines")
    leaves = whole_lines.groupBy("leaf").count().where(F.col("count") >= least_documents)
    parsed = docs.select("doc_id", "text", "text_key").mapInArrow(
        _parsed, "leaf long, doc_id long, text_key long, line int, whole long, words array<int>")
    # The leaves have no size bound, so they are never broadcast.
    lines = stage(parsed.join(leaves.select("leaf").hint("merge"), "leaf", "left_semi"), "lines")

    once = lines.select("leaf", "whole", "doc_id", "text_key").distinct().groupBy("leaf", "whole").agg(F.count(F.lit(1)).alias("n_documents"))
    forms = stage(lines.groupBy("leaf", "whole").agg(F.first("words").alias("words")).join(once, ["leaf", "whole"]), "line-forms")
    words = forms.select("leaf", "whole", "n_documents", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
    at = ["leaf", "place", "word"]
    # A rarer word is in no template that enough documents have.
    known = words.groupBy(*at).agg(F.sum("n_documents").alias("n")).where(F.col("n") >= least_documents)
    n_fixed = F.when(F.col("n_words") < SHORT_WORDS, F.col("n_words")).otherwise(F.ceil(LEAST_FIXED * F.col("n_words"))).cast("int")
    templates = (
        words.join(known, at).groupBy("leaf", "whole", "n_documents", "n_words")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "place", "word"))).alias("known"))
        .where(F.size("known") >= n_fixed)
        .select("leaf", "whole", "n_documents", F.xxhash64(F.slice("known", F.lit(1), n_fixed)).alias("template"))
    )
    templates = stage(templates, "templates")
    common = templates.groupBy("leaf", "template").agg(F.sum("n_documents").alias("n")).where(F.col("n") >= least_documents)
    chosen = templates.join(common.select("leaf", "template"), ["leaf", "template"]).select("leaf", "whole", "template")
    found = stage(lines.drop("words").join(chosen, ["leaf", "whole"]), "template-lines")
    place = F.struct("doc_id", "text_key", "line")
    first = found.groupBy("leaf", "template").agg(F.min(place).alias("first"))
    dropped = found.join(first, ["leaf", "template"]).where(place != F.col("first")).select("doc_id", "text_key", "line")

    document = F.struct("doc_id", "text_key")
    first = whole_lines.groupBy("whole").agg(F.min(document).alias("first"), F.max(document).alias("last")).where("first != last")
    dropped = dropped.union(whole_lines.join(first.hint("merge"), "whole").where(document != F.col("first")).select("doc_id", "text_key", "line"))
    return dropped.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_slices(batches):
        lines = find_words(texts, _NOT_BREAK)
        new = texts.rows.column("text").to_pylist()
        dropped = np.zeros(len(texts), np.int64)
        for k, cut in enumerate(texts.rows.column("lines").to_pylist()):
            if cut:
                cut, dropped[k] = set(cut), len(cut)
                data = texts.data[texts.offsets[k]:texts.offsets[k + 1]].tobytes().decode()
                number, kept = 0, []
                for line in data.split("\n"):
                    if not line or number not in cut:
                        kept.append(line)
                    number += bool(line)
                new[k] = "\n".join(kept)
        yield pa.RecordBatch.from_arrays([
            texts.rows.column("row"), pa.array(new, pa.string()), pa.array(lines.counts.astype(np.int64)), pa.array(dropped),
        ], names=["row", "text", "n_lines", "n_dropped"])


def without_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` with recurring lines cut from ``text``, and n_lines and n_dropped: the lines before, and those cut.

    Columns of ``docs`` with these two names are replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    lines = recurring_lines(rows, least_documents)
    cut = rows.join(lines.hint("merge"), ["doc_id", "text_key"], "left").select("row", "text", "lines")
    schema = StructType([
        rows.schema["row"], StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return cut.mapInArrow(_cut, schema).select(
        *[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        "n_lines", "n_dropped")


def recurring_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the corpus without its recurring lines."""
    return without_recurring_lines(documents(spark, tables).select("doc_id", "text"))
