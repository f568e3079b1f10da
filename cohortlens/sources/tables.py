"""Input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

# Raw invoice rows as the order system exports them (fixed schema of the raw table).
RAW_COLUMNS = (
    "invoice", "stock_code", "description", "quantity", "invoice_date", "price",
    "customer_id", "country",
)

RAW_SCHEMA = StructType([
    StructField("invoice", StringType()),
    StructField("stock_code", StringType()),
    StructField("description", StringType()),
    StructField("quantity", IntegerType()),
    StructField("invoice_date", TimestampNTZType()),
    StructField("price", DecimalType(10, 3)),
    StructField("customer_id", LongType()),
    StructField("country", StringType()),
])

CLEANED_SCHEMA = StructType(RAW_SCHEMA.fields + [
    StructField("is_return", IntegerType()),
    StructField("line_revenue", DecimalType(21, 3)),
])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "invoice_lines")


def landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "landing_lines")


def redelivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "redelivered_lines")


def customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_accounts")


def account_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "account_changes")
