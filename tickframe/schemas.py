"""Declared schemas of the landed inputs, staged tables and CSV exports.

Every reader binds these schemas by name; nothing is inferred.  Column names are
snake_case inside the package; the export headers restore the spelling that downstream
consumers of the CSV files expect.
"""

from pyspark.sql import types as T

# ---------------------------------------------------------------- landed inputs

WATCH_SYMBOLS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("stock_symbol", T.StringType()),
])

PRICE_BARS = T.StructType([
    T.StructField("bar_seq", T.LongType()),
    T.StructField("stock", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STATEMENT_LINES = T.StructType([
    T.StructField("line_seq", T.LongType()),
    T.StructField("fetch_no", T.LongType()),
    T.StructField("stock", T.StringType()),
    T.StructField("freq", T.StringType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("line_item", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

QUOTE_PAGES = T.StructType([
    T.StructField("page_seq", T.LongType()),
    T.StructField("stock", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

LANDED = {
    "watch_symbols": WATCH_SYMBOLS,
    "price_bars": PRICE_BARS,
    "statement_lines": STATEMENT_LINES,
    "quote_pages": QUOTE_PAGES,
}

# ---------------------------------------------------------------- staged tables

SYMBOLS = T.StructType([
    T.StructField("stock", T.StringType()),
    T.StructField("pos", T.LongType()),
])

STOCKS_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("stock", T.StringType()),
])

STOCKS_INCOME = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("gross_profit", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("diluted_eps", T.DoubleType()),
    T.StructField("stock", T.StringType()),
])

STOCKS_DATA_WEB = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("market_cap", T.StringType()),
    T.StructField("pe_ratio", T.DoubleType()),
    T.StructField("dividend", T.StringType()),
    T.StructField("stock", T.StringType()),
])

PE_RATIOS = T.StructType([
    T.StructField("stock", T.StringType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("average_value", T.DoubleType()),
    T.StructField("diluted_eps", T.DoubleType()),
    T.StructField("pe_ratio", T.DoubleType()),
    T.StructField("formatted_date", T.DateType()),
])

# Character limits of the staging tables: column -> maximum length, in check order.
HISTORY_LIMITS = {"stock": 10}
INCOME_LIMITS = {"stock": 10}
QUOTE_LIMITS = {"stock": 10, "market_cap": 20, "dividend": 10}

# The three income-statement line items the job keeps, by their exact provider labels,
# mapped to the column each one fills.
INCOME_METRICS = {
    "Gross Profit": "gross_profit",
    "Total Revenue": "total_revenue",
    "Diluted EPS": "diluted_eps",
}

# Quote-panel labels read by the snapshot, matched exactly.
LABEL_MARKET_CAP = "Market cap"
LABEL_PE_RATIO = "P/E ratio"
LABEL_DIVIDEND = "Dividend yield"

# CSS class token that marks the statistics panel of a quote page.
PANEL_CLASS = "eYanAe"

# ---------------------------------------------------------------- exports

# Export name -> (source columns in order, header written to the CSV file).
EXPORTS = {
    "pe_ratios_table": (
        ["stock", "high", "low", "average_value", "diluted_eps", "pe_ratio", "formatted_date"],
        ["Stock", "High", "Low", "average_value", "Diluted EPS", "pe_ratio", "formatted_date"],
    ),
    "stocks_price_history_table": (
        ["stock", "open", "high", "low", "close", "formatted_date"],
        ["Stock", "Open", "High", "Low", "Close", "formatted_date"],
    ),
    "stocks_current_pe_ratio_table": (
        ["id", "date", "market_cap", "pe_ratio", "dividend", "stock", "formatted_date"],
        ["ID", "Date", "Market Cap", "PEratio", "Dividend", "Stock", "formatted_date"],
    ),
    "stocks_yearly_income_table": (
        ["id", "date", "gross_profit", "total_revenue", "diluted_eps", "stock", "formatted_date"],
        ["ID", "Date", "Gross Profit", "Total Revenue", "Diluted EPS", "Stock", "formatted_date"],
    ),
    "stocks_quarterly_income_table": (
        ["id", "date", "gross_profit", "total_revenue", "diluted_eps", "stock", "formatted_date"],
        ["ID", "Date", "Gross Profit", "Total Revenue", "Diluted EPS", "Stock", "formatted_date"],
    ),
}

# File-name stamp of an export: the run time as month, day, year, hours, minutes, seconds.
EXPORT_STAMP_FORMAT = "%m%d%Y%H%M%S"
