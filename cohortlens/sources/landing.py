"""Parse delivered export files (one row per physical text line) into typed raw rows.

Each line is parsed on its own with built-in expressions - a quote-aware split, regular
expressions and ``try_`` casts - so the parser is a narrow map that streams as well as
it batches, and a file split over many tasks or micro-batches parses the same.

A line loads when it has exactly 8 fields, an integer quantity, a decimal price with at
most 3 places and an empty or valid 'YYYY-MM-DD HH:MM:SS' date; any other data line goes
to quarantine with the first failing test as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import RAW_COLUMNS

# The header line every export file starts with.
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
FIELDS = 8
_INT = r"^[+-]?[0-9]+$"
_PRICE = r"^[+-]?[0-9]+(\.[0-9]{1,3})?$"
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
_WHOLE = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"

REASONS = ("field_count", "quantity", "price", "invoice_date")


def _fields(line: Column) -> Column:
    """The line cut at its commas outside double quotes: those with an even number of quotes behind them.

    Between two quotes a piece is either inside or outside as a whole. Commas outside become line
    breaks, which no line holds, so a line of any length is read in one pass.
    """
    pieces = F.split(line, '"', -1)
    outside = lambda i: (F.size(pieces) - 1 - i) % 2 == 0
    marked = F.transform(pieces, lambda x, i: F.when(outside(i), F.replace(x, F.lit(","), F.lit("\n"))).otherwise(x))
    return F.split(F.array_join(marked, '"'), "\n", -1)


def _field(i: int) -> Column:
    raw = F.get(F.col("_fields"), i)
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def _timestamp(text: Column) -> Column:
    parts = [F.regexp_extract(text, _DATE, i).try_cast("int") for i in range(1, 7)]
    return F.try_make_timestamp_ntz(*parts)


def parse_landing(lines: DataFrame) -> DataFrame:
    """All data lines (not line 1, not empty) with their parsed fields and a reject reason."""
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    data = (
        lines.withColumn("_line", line)
        .where((F.col("line_no") != 1) & (F.col("_line") != ""))
        .withColumn("_fields", _fields(F.col("_line")))
    )
    names = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
             "customer_id", "country"]
    parsed = data.select(
        "file_name", "line_no", "line",
        F.size("_fields").alias("_n"),
        *[_field(i).alias(f"_{c}") for i, c in enumerate(names)],
    )
    q_int = F.col("_quantity").try_cast("int")
    p_dec = F.col("_price").try_cast("decimal(10,3)")
    d_ts = _timestamp(F.col("_invoice_date"))
    cust_num = F.col("_customer_id").try_cast("decimal(38,10)")
    reason = (
        F.when(F.col("_n") != FIELDS, F.lit("field_count"))
        .when(~F.col("_quantity").rlike(_INT) | q_int.isNull(), F.lit("quantity"))
        .when(~F.col("_price").rlike(_PRICE) | p_dec.isNull(), F.lit("price"))
        .when((F.col("_invoice_date") != "") & d_ts.isNull(), F.lit("invoice_date"))
    )
    whole = F.col("_customer_id").rlike(_WHOLE)
    return parsed.select(
        "file_name", "line_no", "line", reason.alias("reason"),
        F.col("_invoice").alias("invoice"),
        F.col("_stock_code").alias("stock_code"),
        F.col("_description").alias("description"),
        q_int.alias("quantity"),
        F.when(F.col("_invoice_date") == "", F.lit(None).cast("timestamp_ntz")).otherwise(d_ts)
        .alias("invoice_date"),
        p_dec.alias("price"),
        F.when(whole, cust_num.try_cast("bigint")).alias("customer_id"),
        F.col("_country").alias("country"),
    )


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Typed raw rows of the lines that load (raw-table schema plus file and line number)."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *RAW_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine: lines that do not load, with the stored text and the first failing test."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def load_landing_files(lines: DataFrame) -> DataFrame:
    return loaded_rows(parse_landing(lines))


def landing_rejects(lines: DataFrame) -> DataFrame:
    return rejected_rows(parse_landing(lines))


def landing_file_report(lines: DataFrame) -> DataFrame:
    """Per file: physical lines, data lines, loaded, rejected and rejected by reason."""
    physical = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    parsed = parse_landing(lines)
    per = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        *[F.count_if(F.col("reason") == r).alias(f"rejected_{r}") for r in REASONS],
    )
    zero = F.lit(0).cast("long")
    return physical.join(per, on="file_name", how="left").select(
        "file_name", "lines",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["data_lines", "loaded", "rejected", *[f"rejected_{r}" for r in REASONS]]],
    )
