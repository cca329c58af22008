"""Cleaned tables and P/E ratios that follow an edited watchlist and newly landed data.

``CleanedTables`` keeps the cleaned prices, statements and quote snapshots in one folder as
incremental states (see ``plans/incremental.py``) and the P/E table derived from them.
``merge`` adds what has landed since the last run.  ``change`` moves all of them to another
watchlist: an added symbol gets its whole landed history, a removed one disappears, and the
rows of the others stay.  After either, the tables equal those built from nothing, and
doing it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans import incremental, valuation
from tickframe.plans.ingest import DEFAULT_START
from tickframe.session import run_concurrently
from tickframe.sources import landed, storage

COUNTS = ["price_rows", "yearly_rows", "quarterly_rows", "quote_rows", "pe_rows"]


class CleanedTables:
    """The cleaned tables under the folder ``base``, fed from the landed tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, base: str, start: str | None = DEFAULT_START):
        self.spark, self.tables_dir, self.base, self.start = spark, tables_dir, base.rstrip("/"), start

    def _state(self, name: str) -> str:
        return f"{self.base}/{name}"

    def prices(self) -> DataFrame:
        return incremental.read_bar_state(self.spark, self._state("prices"))

    def statements(self) -> DataFrame:
        return incremental.read_state(self.spark, self._state("statements"), incremental.STATEMENT_STATE)

    def quotes(self) -> DataFrame:
        return incremental.read_state(self.spark, self._state("quotes"), incremental.QUOTE_STATE)

    def pe_ratios(self) -> DataFrame:
        """The P/E table of the present prices and statements, stored once per pair of versions."""
        prices, statements = (incremental.latest_version(self.spark, self._state(n)).number for n in ("prices", "statements"))
        path = f"{self.base}/pe_ratios/prices={prices:08d}-statements={statements:08d}"

        def write(tmp: str) -> None:
            bars = self.prices()
            yearly = self.statements().where("freq = 'yearly'").withColumnRenamed("period_end", "date")
            month_ends = valuation.month_end_prices(bars, valuation.month_last_trading_day(bars))
            valuation.pe_ratios(month_ends, yearly).write.parquet(tmp)

        storage.publish(self.spark, path, write)
        return self.spark.read.parquet(path)

    def merge(self, symbols: DataFrame) -> None:
        """Add the rows of watched ``symbols`` that landed since the last merge."""
        spark, tables = self.spark, self.tables_dir
        run_concurrently([
            lambda: incremental.merge_bars(spark, self._state("prices"), landed.price_bars(spark, tables), symbols, start=self.start),
            lambda: incremental.merge_statements(spark, self._state("statements"), landed.statement_lines(spark, tables), symbols),
            lambda: incremental.merge_rows(spark, self._state("quotes"), incremental.QUOTES, landed.quote_pages(spark, tables), symbols),
        ])
        self.pe_ratios()

    def change(self, symbols: DataFrame) -> None:
        """Bring all tables to the watchlist ``symbols``, without merging newly landed rows."""
        spark, tables = self.spark, self.tables_dir
        run_concurrently([
            lambda: incremental.change_bars(spark, self._state("prices"), landed.price_bars(spark, tables), symbols, self.start),
            lambda: incremental.change_rows(spark, self._state("statements"), incremental.STATEMENTS,
                                            landed.statement_lines(spark, tables), symbols),
            lambda: incremental.change_rows(spark, self._state("quotes"), incremental.QUOTES, landed.quote_pages(spark, tables), symbols),
        ])
        self.pe_ratios()

    def row_counts(self) -> DataFrame:
        """Rows of every symbol in each table (null where it has none)."""
        def counts(df: DataFrame, **columns) -> DataFrame:
            return df.groupBy("stock").agg(*(c.alias(name) for name, c in columns.items()))

        rows = F.count(F.lit(1))
        tables = [
            counts(self.prices(), price_rows=rows),
            counts(self.statements(), yearly_rows=F.count_if(F.col("freq") == "yearly"),
                   quarterly_rows=F.count_if(F.col("freq") == "quarterly")),
            counts(self.quotes(), quote_rows=rows),
            counts(self.pe_ratios(), pe_rows=rows),
        ]
        joined = tables[0]
        for table in tables[1:]:
            joined = joined.join(table, "stock", "full")
        return joined


def watchlist_change(tables: CleanedTables, old: DataFrame, new: DataFrame) -> DataFrame:
    """Move ``tables`` from the watchlist ``old`` to ``new`` (symbols in column ``stock``).

    Returns one row per symbol on either list: whether it was added, removed or kept, and its
    rows in each table afterwards.
    """
    tables.change(new)
    before, after = (symbols.select("stock").distinct().withColumn(name, F.lit(True))
                     for symbols, name in ((old, "_before"), (new, "_after")))
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed").otherwise("kept")
    return before.join(after, "stock", "full").join(tables.row_counts(), "stock", "left").select(
        "stock", change.alias("change"), *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS))
