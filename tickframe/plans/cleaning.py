"""Cleaning of the staged tables.

Each cleaned table is its staged table plus ``formatted_date`` (equal to ``date``).
The income tables first lose rows whose three metrics are all missing; then every table
keeps, per (stock, date), only the row with the lowest id, whatever its other columns
hold.  Because the null filter runs first, an empty row never hides a later row of the
same key.  Ids are not renumbered, so gaps remain, and cleaning twice changes nothing.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.dedup import keep_first
from tickframe.operators.numbering import rows_before
from tickframe.plans import ingest, quotes
from tickframe.plans.ingest import watchlist_symbols
from tickframe.plans.tables import store_version
from tickframe.sources import landed

log = logging.getLogger(__name__)

METRICS = ["gross_profit", "total_revenue", "diluted_eps"]
AUDIT_SCHEMA = "table_name string, step string, rows_before bigint, rows_after bigint"
DEDUP_KEYS = ["stock", "date"]

# Staged table name -> whether its cleaning drops empty metric rows.
CLEANED_TABLES = {
    "stocks_history": False,
    "stocks_yearly_income": True,
    "stocks_quarterly_income": True,
    "stocks_data_web": False,
}


def add_formatted_date(df: DataFrame) -> DataFrame:
    return df.withColumn("formatted_date", F.col("date"))


def drop_empty_metrics(df: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """Remove rows whose metrics are all null; one present metric keeps the row."""
    return df.where(F.coalesce(*[F.col(m) for m in metrics]).isNotNull())


def keep_first_per_key(df: DataFrame, keys: list[str] = DEDUP_KEYS) -> DataFrame:
    return keep_first(df, keys, [F.col("id")])


def clean(df: DataFrame, drop_empty: bool) -> DataFrame:
    """The cleaned table: formatted_date added, empty rows dropped if asked, deduplicated."""
    out = add_formatted_date(df)
    if drop_empty:
        out = drop_empty_metrics(out)
    return keep_first_per_key(out)


def step_counts(table_name: str, staged: DataFrame, cleaned: DataFrame,
                drop_empty: bool) -> list[tuple[str, str, int, int]]:
    """Rows entering and leaving each cleaning step, counted by separate actions.

    Counting with actions (rather than accumulating during the write) stays exact when
    Spark re-runs tasks after losing an executor; a stored cleaned table answers its
    count from Parquet footers.
    """
    before = staged.count()
    after = cleaned.count()
    if not drop_empty:
        return [(table_name, "dedup", before, after)]
    kept = drop_empty_metrics(staged).count()
    return [(table_name, "drop_empty", before, kept), (table_name, "dedup", kept, after)]


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows entering and leaving each cleaning step of each table.

    Cleaning keeps one row per stock and date that has any, so counts per stock and date
    answer all steps: no id is needed, and the rows themselves are never shuffled.
    """
    parts = []
    for name, df in tables.items():
        drop_empty = CLEANED_TABLES[name]
        kept = F.count(F.coalesce(*METRICS)) if drop_empty else F.count(F.lit(1))
        days = df.groupBy(*DEDUP_KEYS).agg(F.count(F.lit(1)).alias("landed"), kept.alias("kept"))
        total = days.agg(F.coalesce(F.sum("landed"), F.lit(0)).alias("landed"), F.coalesce(F.sum("kept"), F.lit(0)).alias("kept"),
                         F.count_if(F.col("kept") > 0).alias("left"))
        steps = [("drop_empty", "landed", "kept")] * drop_empty + [("dedup", "kept", "left")]
        parts.append(total.select(F.lit(name).alias("table_name"), F.inline(F.array(*(
            F.struct(F.lit(step).alias("step"), F.col(before).alias("rows_before"), F.col(after).alias("rows_after"))
            for step, before, after in steps)))))
    return reduce(DataFrame.union, parts)


def clean_prices(watched: DataFrame) -> DataFrame:
    """The cleaned price history straight from the landed bars of watched symbols.

    A bar's id is the number of bars before it by position, date and landing.  The kept bar is
    the first of its stock and date, so counts per stock and date give its id, and no
    bar has to be sorted or numbered.  Equals ``clean`` over ``ingest.price_history``.
    """
    days = watched.groupBy("stock", "pos", "date").agg(
        F.count(F.lit(1)).alias("id"), *(F.min_by(c, "bar_seq").alias(c) for c in ingest.PRICE_COLUMNS))
    numbered = rows_before(days, "pos", ["id"], "date")
    return add_formatted_date(numbered.select("id", "date", *ingest.PRICE_COLUMNS, "stock"))


# ---------------------------------------------------------------- jobs

def _report(spark: SparkSession, counts: DataFrame, table_name: str) -> None:
    stored = store_version(spark, counts.coalesce(1), f"audit_{table_name}")
    for name, step, before, after in stored.collect():
        log.info("cleaning %s %s: %d -> %d rows", name, step, before, after)


def clean_and_store(spark: SparkSession, staged: DataFrame, table_name: str) -> DataFrame:
    """Clean a staged table, store the cleaned table and report its step counts.

    Returns the stored cleaned table.  The counts are logged and kept as the table
    ``audit_<table_name>``; counting the staged rows reads the numbering's persisted
    result rather than the landed data.
    """
    drop_empty = CLEANED_TABLES[table_name]
    cleaned = store_version(spark, clean(staged, drop_empty), f"cleaned_{table_name}")
    _report(spark, spark.createDataFrame(step_counts(table_name, staged, cleaned, drop_empty), AUDIT_SCHEMA), table_name)
    return cleaned


def clean_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    watched = ingest.watched_bars(landed.price_bars(spark, tables_dir), watchlist_symbols(spark, tables_dir))
    cleaned = store_version(spark, clean_prices(watched), "cleaned_stocks_history")
    _report(spark, row_count_audit({"stocks_history": watched}), "stocks_history")
    return cleaned


def clean_yearly_income_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = ingest.income_from(spark, tables_dir, watchlist_symbols(spark, tables_dir), "yearly")
    return clean_and_store(spark, staged, "stocks_yearly_income")


def clean_quarterly_income_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = ingest.income_from(spark, tables_dir, watchlist_symbols(spark, tables_dir), "quarterly")
    return clean_and_store(spark, staged, "stocks_quarterly_income")


def clean_quote_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = watchlist_symbols(spark, tables_dir)
    staged = quotes.quote_statistics(landed.quote_pages(spark, tables_dir), symbols)
    return clean_and_store(spark, staged, "stocks_data_web")


def row_count_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = watchlist_symbols(spark, tables_dir)
    lines = landed.statement_lines(spark, tables_dir)
    income = {f"stocks_{freq}_income": ingest.watched_metrics(lines, symbols, freq).withColumnRenamed("period_end", "date")
              for freq in ("yearly", "quarterly")}
    panels = quotes.watched_panels(landed.quote_pages(spark, tables_dir), symbols)
    return row_count_audit({"stocks_history": ingest.watched_bars(landed.price_bars(spark, tables_dir), symbols), **income,
                            "stocks_data_web": quotes.panel_statistics(panels, symbols)})


# ---------------------------------------------------------------- the same results in SQL

def _clean_sql(staged_sql: str, drop_empty: bool) -> str:
    where = "WHERE coalesce(gross_profit, total_revenue, diluted_eps) IS NOT NULL" if drop_empty else ""
    return f"""
SELECT *, date AS formatted_date FROM ({staged_sql})
{where}
QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY id) = 1
"""


CLEAN_PRICE_HISTORY_SQL = _clean_sql(ingest.PRICE_HISTORY_SQL, drop_empty=False)
CLEAN_YEARLY_INCOME_SQL = _clean_sql(ingest.YEARLY_INCOME_SQL, drop_empty=True)
CLEAN_QUARTERLY_INCOME_SQL = _clean_sql(ingest.QUARTERLY_INCOME_SQL, drop_empty=True)
