"""Readers of the landed tables, each bound to its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema; columns are bound by name."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(tables_dir, name))


def watch_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "watch_symbols")


def watchlist_file(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, stock_symbol) of a user's watchlist: one CSV file with a header.

    All columns are read as text and those other than ``stock_symbol`` are ignored; a
    file without that column is an error.  Quoted text may hold line breaks, so one task
    reads the file, and its rows are numbered in file order.
    """
    lines = spark.read.options(header=True, multiLine=True, escape='"', encoding="UTF-8").csv(path)
    if "stock_symbol" not in lines.columns:
        raise ValueError(f"{path} has no column stock_symbol")
    return lines.select(F.monotonically_increasing_id().alias("line_no"), "stock_symbol")


def price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "price_bars")


def statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "statement_lines")


def quote_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "quote_pages")
