"""Change logs of streaming state, merged in levels.

Every micro-batch writes the rows it changes as one piece. Eight pieces in a row are merged
into one, eight of those into a larger one, and so on. So a row is written once per level,
and the state after any number of batches is read from a few pieces.

A piece is a folder named by its first and last batch. It counts once it is complete: after a
stop in the middle of a merge the smaller pieces still hold all rows, and the batch that is
then repeated writes the same pieces again. Pieces that lie inside a larger complete one are
no longer read; they stay until whoever owns the folder removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.storage import list_dir_names, path_exists

MERGED_PIECES = 8


def latest_rows(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merges the changes of a key into the row of its latest batch."""
    def merge(changes: DataFrame) -> DataFrame:
        values = [c for c in changes.columns if c not in (*keys, "batch")]
        return changes.groupBy(*keys).agg(*[F.max_by(c, "batch").alias(c) for c in values], F.max("batch").alias("batch"))
    return merge


def summed_rows(*keys: str, **others: Callable[[str], Column]) -> Callable[[DataFrame], DataFrame]:
    """Merges the changes of a key, which are exact numbers to add, into their sum.

    ``others`` names the columns that are merged in another way, such as ``first_date=F.min``.
    """
    def merge(changes: DataFrame) -> DataFrame:
        values = [f for f in changes.schema if f.name not in (*keys, "batch")]
        merged = [others.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name) for f in values]
        return changes.groupBy(*keys).agg(*merged, F.max("batch").alias("batch"))
    return merge


class ChangeLog:
    """The changes of all batches below ``path``, and how those of one key are merged."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], merged_pieces: int = MERGED_PIECES):
        self.spark, self.path, self.merge, self.merged_pieces = spark, path, merge, merged_pieces

    def add(self, changes: DataFrame, batch: int) -> None:
        """Write the changes of a batch, and merge the pieces that it completes."""
        self._write(changes.withColumn("batch", F.lit(batch).cast("long")), batch, batch)
        length = self.merged_pieces
        while (batch + 1) % length == 0:
            first = batch + 1 - length
            self._write(self.merge(self._read(self._pieces(first, batch, length - 1))), first, batch)
            length *= self.merged_pieces

    def changes(self, batch: int) -> DataFrame:
        """The rows that one batch has changed."""
        return self.spark.read.parquet(f"{self.path}/{batch}-{batch}").drop("batch")

    def state(self, last: int | None = None) -> DataFrame | None:
        """The merged row of every key after the batch ``last`` or the latest one; None before the first batch."""
        pieces = self._pieces(0, last)
        return self.merge(self._read(pieces)).drop("batch") if pieces else None

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{first}-{last}")

    def _read(self, pieces: list[str]) -> DataFrame:
        return self.spark.read.parquet(*pieces)

    def _pieces(self, first: int, last: int | None, longest: int | None = None) -> list[str]:
        """The fewest complete pieces that hold the batches from ``first`` to ``last``."""
        spans = [tuple(map(int, name.split("-"))) for name in list_dir_names(self.spark, self.path)]
        chosen, following = [], first
        for begin, end in sorted(spans, key=lambda span: (span[0], -span[1])):
            fits = begin >= following and (last is None or end <= last) and (longest is None or end - begin < longest)
            if fits and path_exists(self.spark, f"{self.path}/{begin}-{end}/_SUCCESS"):
                chosen.append(f"{self.path}/{begin}-{end}")
                following = end + 1
        return chosen
