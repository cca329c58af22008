"""Quote pages: panel detection, symbol validation and the quote snapshot.

An unknown symbol still gets HTTP 200 with a "no results" page, so a symbol is valid
only when one of its landed pages carries the statistics panel.  The snapshot reads
market cap, P/E and dividend yield from every good page of a valid symbol.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.html_panel import last_value, may_have_panel, stat_pairs
from tickframe.functions.timestamps import utc_date
from tickframe.functions.values import dashes_to_zero, parse_decimal_text
from tickframe.operators.joins import join_checked
from tickframe.operators.numbering import number_rows
from tickframe.operators.partitioning import spread
from tickframe.plans.ingest import WATCHLIST_SQL, watchlist_symbols
from tickframe.plans.tables import store_version
from tickframe.schemas import LABEL_DIVIDEND, LABEL_MARKET_CAP, LABEL_PE_RATIO
from tickframe.sources import landed
from tickframe.sources.saved_pages import missing_pages, saved_pages

log = logging.getLogger(__name__)

DEFAULT_URL_TEMPLATE = "https://www.google.com/finance/quote/{stock}:{exchange}"
DEFAULT_EXCHANGE = "NASDAQ"


def quote_stat_pairs(pages: DataFrame) -> DataFrame:
    """Label/value pairs of every page's panel; null without a panel or html."""
    return spread(pages).select("page_seq", "stock", stat_pairs(F.col("html")).alias("pairs"))


def has_stats_panel(pages: DataFrame) -> DataFrame:
    """Every page flagged with whether it carries the panel."""
    return spread(pages).select(
        "page_seq", "stock", "status", stat_pairs(F.col("html")).isNotNull().alias("has_panel")
    )


def page_panels(pages: DataFrame) -> DataFrame:
    """Every page with its panel pairs parsed (null without a panel); html is dropped.

    Parsing is the costly step of quote work, so the daily run stores this table once
    and derives validation and the snapshot from it.
    """
    return spread(pages).select(
        "page_seq", "stock", "status", "fetched_at", stat_pairs(F.col("html")).alias("pairs"))


def panel_stocks(pages: DataFrame) -> DataFrame:
    """Distinct symbols with at least one page, of any status, that has the panel."""
    return (
        spread(pages.where(may_have_panel(F.col("html"))))
        .where(stat_pairs(F.col("html")).isNotNull())
        .select("stock").distinct()
    )


def validate_symbols(symbols: DataFrame, pages: DataFrame) -> DataFrame:
    """Watched symbols that have a page with the panel."""
    return symbols.join(panel_stocks(pages), "stock", "left_semi").select("stock", "pos")


def validate_from_panels(symbols: DataFrame, panels: DataFrame) -> DataFrame:
    """``validate_symbols`` over already parsed pages."""
    with_panel = panels.where(F.col("pairs").isNotNull()).select("stock").distinct()
    return symbols.join(with_panel, "stock", "left_semi").select("stock", "pos")


def panel_statistics(panels: DataFrame, symbols: DataFrame) -> DataFrame:
    """The three statistics of every good page of a watched symbol, not yet numbered.

    A status-200 page with the panel proves its symbol valid, so the validation is the
    panel test on the page itself.  The last row of a label wins; a missing market cap
    or dividend is ``'0'``, a dividend of ``-`` is ``'0'``; a missing P/E is 0.0 and a
    P/E that is not a number (after removing thousands commas) is null.
    """
    good = panels.where((F.col("status") == 200) & F.col("pairs").isNotNull())
    parsed = join_checked(good, symbols, "stock")
    pe_text = last_value(F.col("pairs"), LABEL_PE_RATIO)
    return parsed.select(
        "stock", "pos", "fetched_at", "page_seq",
        utc_date(F.col("fetched_at")).alias("date"),
        F.coalesce(last_value(F.col("pairs"), LABEL_MARKET_CAP), F.lit("0")).alias("market_cap"),
        F.when(pe_text.isNull(), F.lit(0.0)).otherwise(parse_decimal_text(pe_text)).alias("pe_ratio"),
        F.coalesce(dashes_to_zero(last_value(F.col("pairs"), LABEL_DIVIDEND)), F.lit("0")).alias("dividend"),
    )


def snapshot_from_panels(panels: DataFrame, symbols: DataFrame, persist_input: bool = False) -> DataFrame:
    """The numbered quote snapshot (``stocks_data_web``) from parsed pages, ids from 1."""
    stats = panel_statistics(panels, symbols)
    numbered = number_rows(stats, ["pos", "fetched_at", "page_seq"], "id", start=1,
                           persist_input=persist_input)
    return numbered.select("id", "date", "market_cap", "pe_ratio", "dividend", "stock")


def watched_panels(pages: DataFrame, symbols: DataFrame) -> DataFrame:
    """The parsed panels of watched symbols; only their status-200 pages are parsed."""
    return page_panels(join_checked(spread(pages.where(F.col("status") == 200)), symbols.select("stock"),
                                    "stock", "left_semi"))


def quote_statistics(pages: DataFrame, symbols: DataFrame) -> DataFrame:
    """The numbered quote snapshot from landed pages; parsed rows are kept for the numbering passes."""
    return snapshot_from_panels(watched_panels(pages, symbols), symbols, persist_input=True)


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages saved as HTML files in ``folder``; listed files that are missing are stored and logged."""
    missing = store_version(spark, missing_pages(spark, folder), "missing_pages")
    count = missing.count()
    if count:
        log.warning("%d listed pages are missing in %s, among them %s", count, folder, [r.file for r in missing.head(5)])
    return saved_pages(spark, folder)


def saved_page_statistics(spark: SparkSession, folder: str, symbols: DataFrame) -> DataFrame:
    """The numbered quote snapshot from a folder of saved HTML files."""
    return quote_statistics(read_saved_pages(spark, folder), symbols)


def failed_page_report(pages: DataFrame) -> DataFrame:
    """Requests that did not return HTTP 200, per symbol and status."""
    return (
        pages.where(F.col("status") != 200)
        .groupBy("stock", "status")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def quote_urls(symbols: DataFrame, template: str = DEFAULT_URL_TEMPLATE,
               exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """The quote-page address of each watched symbol: the template with both slots filled.

    Each slot takes its exact text, in one pass, so no symbol text is read as a slot.
    """
    parts = [F.lit(part.replace("{exchange}", exchange)) for part in template.split("{stock}")]
    filled = [x for part in parts for x in (part, F.col("stock"))][:-1]
    return symbols.select("stock", "pos", F.concat(*filled).alias("url"))


# ---------------------------------------------------------------- jobs

def quote_stat_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quote_stat_pairs(landed.quote_pages(spark, tables_dir))


def has_stats_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return has_stats_panel(landed.quote_pages(spark, tables_dir))


def validate_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = watchlist_symbols(spark, tables_dir)
    return validate_symbols(symbols, landed.quote_pages(spark, tables_dir))


def quote_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the numbered snapshot, reports failed requests, stores the staged table."""
    symbols = watchlist_symbols(spark, tables_dir)
    pages = landed.quote_pages(spark, tables_dir)
    failed = store_version(spark, failed_page_report(pages), "failed_pages")
    for row in failed.groupBy("status").agg(F.sum("requests").alias("n")).collect():
        log.info("quote requests with status %s: %d", row["status"], row["n"])
    return store_version(spark, quote_statistics(pages, symbols), "stocks_data_web")


def failed_page_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed_page_report(landed.quote_pages(spark, tables_dir))


def quote_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quote_urls(watchlist_symbols(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements for the jobs that need no HTML parsing.

FAILED_PAGE_REPORT_SQL = """
SELECT stock, status, count(*) AS requests, min(fetched_at AT TIME ZONE 'UTC') AS first_at, max(fetched_at AT TIME ZONE 'UTC') AS last_at
FROM quote_pages WHERE status <> 200
GROUP BY stock, status
"""

QUOTE_URLS_SQL = f"""
SELECT stock, pos, 'https://www.google.com/finance/quote/' || stock || ':NASDAQ' AS url FROM ({WATCHLIST_SQL})
"""
