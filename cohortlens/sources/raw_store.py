"""The raw invoice table as its loaded lines and the files delivered since, each stored once.

A delivery writes only its own rows, and then the list of its files. That list is what makes it
count: from then on the rows of these files are those of this delivery, and the ones that the
table held before are passed over. Nothing is ever rewritten, so a delivery costs what it
brings, a stopped one leaves the table as it was, and the table can be read as it stood after
any delivery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.storage import list_dir_names, path_exists
from cohortlens.sources.tables import RAW_COLUMNS

COLUMNS = (*RAW_COLUMNS, "source_file")


def deliveries(spark: SparkSession, store: str) -> list[str]:
    """Names of the complete deliveries, oldest first."""
    return [x for x in list_dir_names(spark, f"{store}/files") if path_exists(spark, f"{store}/files/{x}/_SUCCESS")]


def deliver(store: str, rows: DataFrame, files: DataFrame) -> str:
    """Add the ``rows`` (raw columns and file_name) of the delivered ``files`` (file_name); return the delivery's name.

    A file without rows counts as well: it leaves the table without rows of it.
    """
    spark = rows.sparkSession
    known = deliveries(spark, store)
    number = int(known[-1].split("-")[0]) + 1 if known else 1
    name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    delivery = F.lit(name).alias("delivery")
    source = F.col("file_name").alias("source_file")
    rows.select(*RAW_COLUMNS, source, delivery).write.parquet(f"{store}/rows/{name}")
    files.select(source, delivery).distinct().write.parquet(f"{store}/files/{name}")
    return name


def raw_table(first: DataFrame, store: str, upto: str | None = None) -> DataFrame:
    """``first``, the lines loaded before any delivery, with the files delivered since (up to one delivery)."""
    spark = first.sparkSession
    names = [x for x in deliveries(spark, store) if upto is None or x <= upto]
    if not names:
        return first.select(*COLUMNS)
    latest = spark.read.parquet(*[f"{store}/files/{x}" for x in names]).groupBy("source_file").agg(F.max("delivery").alias("delivery"))
    kept = first.join(latest.select("source_file"), "source_file", "left_anti").select(*COLUMNS)
    rows = spark.read.parquet(*[f"{store}/rows/{x}" for x in names])
    return kept.unionByName(rows.join(latest, ["source_file", "delivery"], "left_semi").select(*COLUMNS))
