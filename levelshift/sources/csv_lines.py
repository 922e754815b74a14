"""Typed CSV reading over files stored as one row per text line.

The input is a table of (line_id, file_name, line_no, line): every physical line
of every file.  Line 1 of each file is its header and is skipped whatever its
names; fields bind by position; blank lines give no row.  Everything is column
expressions, so the scan parallelises over lines like any Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelshift import schemas
from levelshift.functions.csvfields import field, parse_date, parse_float, parse_int, split_fields, strip_cr


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-blank lines with the carriage return removed and fields split."""
    text = strip_cr(F.col("line"))
    return (lines.where(F.col("line_no") != 1)
            .withColumn("line", text)
            .where(F.col("line") != "")
            .withColumn("fields", split_fields(F.col("line"))))


def _parse_once(d: DataFrame, parsed: list) -> DataFrame:
    """Evaluate the parsed columns once per line.

    The parsed values come out of a one-element generator, so filters on them
    (good or bad line) stay above it instead of being rewritten into copies of
    the parsing expressions that would split each line many times over.
    """
    return d.select("line_id", "file_name", "line_no", "line",
                    F.inline(F.array(F.struct(*parsed))))


def customers_typed(lines: DataFrame) -> DataFrame:
    """Data lines bound to the customer schema, plus field count and provenance."""
    f = F.col("fields")
    return _parse_once(data_lines(lines), [
        parse_int(field(f, 0)).alias("customer_id"),
        field(f, 1).alias("first_name"),
        field(f, 2).alias("last_name"),
        field(f, 3).alias("country"),
        F.size(f).alias("n_fields"),
    ])


def orders_typed(lines: DataFrame) -> DataFrame:
    """Data lines bound to the order schema, plus field count and provenance."""
    f = F.col("fields")
    return _parse_once(data_lines(lines), [
        parse_int(field(f, 0)).alias("order_id"),
        parse_int(field(f, 1)).alias("customer_id"),
        parse_date(field(f, 2)).alias("order_date"),
        parse_float(field(f, 3)).alias("amount"),
        F.size(f).alias("n_fields"),
    ])


def csv_scan_customers(lines: DataFrame) -> DataFrame:
    """customer_id int, first_name, last_name, country: one row per data line."""
    return customers_typed(lines).select(*schemas.CUSTOMER_SCHEMA.fieldNames())


def csv_scan_orders(lines: DataFrame) -> DataFrame:
    """order_id int, customer_id int, order_date date, amount float: one row per data line."""
    return orders_typed(lines).select(*schemas.ORDER_SCHEMA.fieldNames())


def read_csv_files(spark: SparkSession, path: str, schema) -> DataFrame:
    """CSV files on storage: each file's header line skipped, fields bound by position to a
    fixed schema (never inferred), doubled quotes inside quoted fields unescaped, and a
    field that does not parse read as NULL."""
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("escape", '"').option("enforceSchema", True).csv(path))


def read_customer_files(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_files(spark, path, schemas.CUSTOMER_SCHEMA)


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_files(spark, path, schemas.ORDER_SCHEMA)
