"""Text-file exports and readers: headerless UTF-16 TSV and UTF-8 CSV with header.

All reads use explicit schemas (no inference). The UTF-16 reader uses ``UTF-16LE`` or
``UTF-16BE`` with ``lineSep='\\n'`` so files stay splittable across tasks; the format of a
file is told from its first bytes (a byte-order mark), read on the driver - a few bytes,
never the file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.sources.storage import head_bytes, list_data_files

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
NULL_TEXT = "NULL"


def _tsv_options(encoding: str) -> dict:
    return {
        "sep": "\t", "header": "false", "encoding": encoding, "lineSep": "\n",
        "nullValue": NULL_TEXT, "quote": '"', "escape": '"',
        "timestampNTZFormat": TS_FORMAT, "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST",
        # keep text exactly: 'Post ' must not come back as 'Post'
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }


def _csv_options() -> dict:
    return {
        "sep": ",", "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
        "timestampNTZFormat": TS_FORMAT, "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST",
        # keep text exactly: 'Post ' must not come back as 'Post'
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }


def _on_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[
        change(F.col(f"`{x.name}`")).alias(x.name) if x.dataType == StringType() else F.col(f"`{x.name}`") for x in df.schema])


def write_utf16_tsv(df: DataFrame, path: str, bom: bool = False) -> None:
    """Headerless tab-separated UTF-16 text, nulls as NULL, and the text NULL itself as \\NULL.

    Little-endian without byte-order mark by default; ``bom=True`` writes big-endian text
    that starts with a byte-order mark (what Java's ``UTF-16`` encoder produces).
    """
    escaped = lambda c: F.regexp_replace(c, rf"\A(\\*{NULL_TEXT})\z", r"\\$1")
    _on_texts(df, escaped).write.mode("overwrite").options(**_tsv_options("UTF-16" if bom else "UTF-16LE")).csv(path)


def read_utf16_tsv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-16LE") -> DataFrame:
    rows = spark.read.schema(schema).options(**_tsv_options(encoding)).csv(path)
    return _on_texts(rows, lambda c: F.regexp_replace(c, rf"\A\\(\\*{NULL_TEXT})\z", "$1"))


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 comma-separated text with one header line; doubles written to read back exactly.

    A null is written as an empty field, so an empty text also reads back as null.
    """
    df.write.mode("overwrite").options(**_csv_options()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_csv_options()).csv(path)


def sniff_encoding(spark: SparkSession, path: str) -> str:
    """'UTF-16LE', 'UTF-16BE' or 'UTF-8', told from the first two bytes of a data file.

    UTF-16 shows by its byte-order mark or, without one, by the zero byte of its first
    character. ``path`` is a file or a folder of files.
    """
    for file in list_data_files(spark, path):
        head = head_bytes(spark, file, 2)
        if head == b"\xff\xfe" or head[1:] == b"\x00":
            return "UTF-16LE"
        if head == b"\xfe\xff" or head[:1] == b"\x00":
            return "UTF-16BE"
        if head:
            return "UTF-8"
    return "UTF-8"


def read_flexible(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export that is either headerless UTF-16 TSV or UTF-8 CSV with a header.

    Fields are read as text and cast explicitly, after a byte-order mark (U+FEFF) is
    dropped from the first field.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    encoding = sniff_encoding(spark, path)
    if encoding.startswith("UTF-16"):
        raw = read_utf16_tsv(spark, path, text_schema, encoding)
    else:
        raw = read_csv(spark, path, text_schema)
    first = schema.fields[0].name
    raw = raw.withColumn(first, F.regexp_replace(F.col(first), "^\ufeff", ""))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
