"""Fill-in-the-middle training texts, kept as piece tables until they are written.

A document is cut at two lines into prefix, middle and suffix, and the model is to write the
middle from the other two. The text is never copied to move its parts: it stays in an
immutable buffer next to one of the markers, and the new text is a list of pieces, each a
range of one buffer. Cutting splits pieces, an arrangement puts them in another order, and
restoring puts them back. Lengths and checksums are read from the pieces as well.

Where a document is cut and how it is arranged depend on its id and the seed alone, so a
repeated run gives the same texts. A null text counts as empty. Empty texts and texts that
hold a marker stay as they are (form ``plain``), since their parts could not be told apart
again. Rows that repeat an id are cut alike, each in its own text; a null id counts as an
empty one. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.llm.stages import documents

MARKERS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = (slice(k, k + 3) for k in (0, 3, 6))
SEED = 7
#: Documents in 100 that are rearranged, and how many of those begin with the suffix.
REARRANGED, SUFFIX_FIRST = 100, 50
#: Parts of the text in the order of each form; 0, 1 and 2 are prefix, middle and suffix.
ORDERS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}


class Piece(NamedTuple):
    """A range of an immutable buffer."""

    buffer: memoryview
    start: int
    end: int

    def view(self) -> memoryview:
        return self.buffer[self.start:self.end]

    def split(self, *cuts: int) -> list[Piece]:
        edges = [self.start, *cuts, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]

    def points(self) -> int:
        """Number of code points of the UTF-8 text."""
        return int(np.count_nonzero(np.frombuffer(self.view(), np.int8) >= -64))


_MARKERS = memoryview(MARKERS)


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the text that the pieces stand for."""
    out = hashlib.sha256()
    for piece in pieces:
        out.update(piece.view())
    return out.hexdigest()


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its marker."""
    out = []
    for marker, part in ORDERS[form]:
        out += [Piece(_MARKERS, marker.start, marker.stop), parts[part]]
    return out


def restore(text: memoryview, form: str) -> list[Piece]:
    """The pieces of a rearranged text in the order of the original, without markers."""
    whole = Piece(text, 0, len(text))
    if form == "plain":
        return [whole]
    data, at, found = bytes(text), 0, []
    for marker, part in ORDERS[form]:
        at = data.index(MARKERS[marker], at)
        found.append((part, at))
        at += 3
    ends = [at for _, at in found[1:]] + [len(data)]
    return [Piece(text, at + 3, end) for (_, at), end in sorted(zip(found, ends))]


def cut(text: memoryview, doc_id: str, seed: int, rearranged: int, suffix_first: int) -> tuple[int, str, list[Piece]]:
    """Number of lines, form, and prefix, middle and suffix (the whole text where it stays plain)."""
    whole = Piece(text, 0, len(text))
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    edges = np.concatenate([[0], ends, [len(text)] if len(text) and (not len(ends) or ends[-1] < len(text)) else []]).astype(np.int64)
    n = len(edges) - 1
    draws = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[k:k + 8], 16) for k in range(0, 32, 8))
    data = bytes(text)
    if not n or h3 % 100 >= rearranged or any(MARKERS[x] in data for x in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", [whole]
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    return n, "spm" if h4 % 100 < suffix_first else "psm", whole.split(int(edges[first]), int(edges[second]))


def _texts(column: pa.Array) -> Iterator[memoryview]:
    for value in column.cast(pa.large_binary()):
        yield memoryview(value.as_buffer() if value.is_valid else b"")


def rearranged_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED,
                     rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, digests: bool = False) -> DataFrame:
    """A struct ``row`` of all columns of ``docs``, and for each row the text to train on.

    Adds n (lines), form, prefix_chars, middle_chars (code points, null where the text stays
    plain) and output. With ``digests`` the row holds the checksums of the output and of the
    text restored from it in place of the output.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(6 if digests else 5)]
            for name, body in zip(batch.column("doc_id").to_pylist(), _texts(batch.column("text"))):
                n, form, parts = cut(body, name or "", seed, rearranged, suffix_first)
                pieces = parts if form == "plain" else arrange(parts, form)
                output = b"".join(x.view() for x in pieces)
                sizes = (None, None) if form == "plain" else (parts[0].points(), parts[1].points())
                last = (digest(pieces), digest(restore(memoryview(output), form))) if digests else (output,)
                for column, value in zip(columns, (n, form, *sizes, *last)):
                    column.append(value)
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), *([pa.string()] * 2 if digests else [pa.binary()])]
            arrays = [pa.array(x, t) for x, t in zip(columns, types)]
            if not digests:
                arrays[-1] = arrays[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), *arrays], names=names)

    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    added = [("n", LongType()), ("form", StringType()), ("prefix_chars", LongType()), ("middle_chars", LongType())]
    added += [(x, StringType()) for x in (("output_sha256", "restored_sha256") if digests else ("output",))]
    schema = StructType([rows.schema["row"], *[StructField(*x) for x in added]])
    names = schema.names
    return rows.mapInArrow(build, schema)


def with_fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with each text rearranged for training and all other columns unchanged."""
    return rearranged_texts(docs, doc_id, text, **options).select(
        *[(F.col("output") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])


def restored_texts(docs: DataFrame, text: str = "output", form: str = "form") -> DataFrame:
    """A struct ``row`` of all columns and the original ``text`` of each rearranged one."""

    def rebuild(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b"".join(x.view() for x in restore(body, kind)) for body, kind in zip(_texts(batch.column("text")), batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.binary()).cast(pa.string())], names=["row", "text"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.coalesce(F.col(form), F.lit("plain")).alias("form"))
    return rows.mapInArrow(rebuild, StructType([rows.schema["row"], StructField("text", StringType())]))


def fill_in_middle_report(spark: SparkSession, tables: str) -> DataFrame:
    """How every document of the corpus is cut and arranged, with checksums of both directions."""
    found = rearranged_texts(documents(spark, tables).select("doc_id", "text"), digests=True)
    return found.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
