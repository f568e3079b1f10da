"""Intermediate tables of the corpus operators.

Every call writes to a folder of its own below the shared folder of the cluster, so a
frame returned earlier never loses its files to a later run, and a lost executor repeats
only the work since the last written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.storage import checkpoint_root


def stage_folder(df: DataFrame, name: str) -> str:
    """A new folder for one table of one run."""
    return f"{checkpoint_root(df.sparkSession)}/cohortlens/corpus/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table."""
    path = stage_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    """A table of the corpus folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
