"""Cleaning and the P/E rule on a hand-worked example, plus watchlist and time edge cases."""

import datetime as dt

from tickframe.functions.timestamps import local_date, parse_bar_ts
from tickframe.plans import cleaning, ingest, valuation
from pyspark.sql import functions as F

D = dt.date.fromisoformat

HISTORY = [
    (0, "2023-12-28", 11.0, 9.0, "AAA"), (1, "2023-12-29", 22.0, 18.0, "AAA"),
    (2, "2023-12-29", 99.0, 97.0, "AAA"), (3, "2023-12-28", 31.0, 29.0, "BBB"),
    (4, "2023-12-29", 42.0, 38.0, "CCC"), (5, "2023-12-29", 52.0, 48.0, "DDD"),
    (6, "2023-12-29", 62.0, 58.0, "EEE"), (7, "2024-01-26", 70.0, 66.0, "FFF"),
    (8, "2024-01-31", 82.0, 78.0, "FFF"),
]
YEARLY = [
    (0, "2023-12-31", None, None, None, "AAA"), (1, "2023-12-31", 5.0, 10.0, 2.0, "AAA"),
    (2, "2023-12-31", 5.0, 10.0, 4.0, "AAA"), (3, "2023-12-31", 5.0, 10.0, 3.0, "BBB"),
    (4, "2023-12-31", 5.0, 10.0, None, "CCC"), (5, "2023-12-31", 5.0, 10.0, 0.0, "DDD"),
    (6, "2023-12-31", 5.0, 10.0, -4.0, "EEE"), (7, "2024-01-28", 5.0, 10.0, 8.0, "FFF"),
    (8, "2022-12-31", 5.0, 10.0, 1.0, "AAA"), (9, "2024-01-02", 5.0, 10.0, 16.0, "FFF"),
]


def history(spark):
    rows = [(i, D(d), h, h, lo, h, 1.0, s) for i, d, h, lo, s in HISTORY]
    return spark.createDataFrame(rows, "id long, date date, open double, high double, low double, "
                                       "close double, volume double, stock string")


def yearly(spark):
    rows = [(i, D(d), g, r, e, s) for i, d, g, r, e, s in YEARLY]
    return spark.createDataFrame(rows, "id long, date date, gross_profit double, total_revenue double, "
                                       "diluted_eps double, stock string")


def test_pe_ratios_hand_worked(spark):
    prices = cleaning.clean(history(spark), drop_empty=False)
    income = cleaning.clean(yearly(spark), drop_empty=True)
    month_last = valuation.month_last_trading_day(prices)
    pe = valuation.pe_ratios(valuation.month_end_prices(prices, month_last), income)
    got = [tuple(r) for r in pe.collect()]
    assert got[:4] == [
        ("AAA", 22.0, 18.0, 20.0, 2.0, 10.0, D("2023-12-29")),
        ("CCC", 42.0, 38.0, 40.0, None, None, D("2023-12-29")),
        ("DDD", 52.0, 48.0, 50.0, 0.0, None, D("2023-12-29")),
        ("EEE", 62.0, 58.0, 60.0, -4.0, -15.0, D("2023-12-29")),
    ]
    assert sorted(got[4:]) == [
        ("FFF", 82.0, 78.0, 80.0, 8.0, 10.0, D("2024-01-31")),
        ("FFF", 82.0, 78.0, 80.0, 16.0, 5.0, D("2024-01-31")),
    ]


def test_cleaning_filters_before_dedup_and_is_idempotent(spark):
    once = cleaning.clean(yearly(spark), drop_empty=True)
    kept = {(r.stock, r.date): r.id for r in once.collect()}
    assert kept[("AAA", D("2023-12-31"))] == 1
    twice = cleaning.clean(once.drop("formatted_date"), drop_empty=True)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_row_count_audit(spark):
    audit = cleaning.row_count_audit({"stocks_history": history(spark), "stocks_yearly_income": yearly(spark)})
    got = sorted(tuple(r) for r in audit.collect())
    assert got == [
        ("stocks_history", "dedup", 9, 8),
        ("stocks_yearly_income", "dedup", 9, 8),
        ("stocks_yearly_income", "drop_empty", 10, 9),
    ]


def test_nan_metrics_are_dropped(spark):
    nan = float("nan")
    lines = spark.createDataFrame(
        [(1, 1, "AAA", "yearly", D("2023-12-31"), "Gross Profit", nan, dt.datetime(2024, 1, 5)),
         (2, 1, "AAA", "yearly", D("2023-12-31"), "Total Revenue", nan, dt.datetime(2024, 1, 5)),
         (3, 1, "AAA", "yearly", D("2023-12-31"), "Diluted EPS", nan, dt.datetime(2024, 1, 5)),
         (4, 1, "AAA", "yearly", D("2022-12-31"), "Net Income", 5.0, dt.datetime(2024, 1, 5)),
         (5, 1, "AAA", "yearly", D("2022-12-31"), "diluted eps", 5.0, dt.datetime(2024, 1, 5))],
        "line_seq long, fetch_no long, stock string, freq string, period_end date, line_item string, "
        "value double, fetched_at timestamp")
    symbols = spark.createDataFrame([("AAA", 0)], "stock string, pos long")
    staged = ingest.income(lines, symbols, "yearly")
    rows = sorted(tuple(r) for r in staged.collect())
    assert rows == [(0, D("2023-12-31"), None, None, None, "AAA"), (1, D("2022-12-31"), None, None, None, "AAA")]
    assert cleaning.clean(staged, drop_empty=True).count() == 0


def test_watchlist_rules(spark):
    watch = spark.createDataFrame(
        [(1, "AMZN"), (2, "NA"), (3, "  "), (4, None), (5, "AMZN"), (6, "AMZN "), (7, ""),
         (8, "ABCDEFGHIJK")], "line_no long, stock_symbol string")
    assert [tuple(r) for r in ingest.read_watchlist(watch).orderBy("pos").collect()] == [
        ("AMZN", 0), ("NA", 1), ("AMZN ", 2), ("ABCDEFGHIJK", 3)]
    rejects = sorted(tuple(r) for r in ingest.watchlist_rejects(watch).collect())
    assert rejects == [(3, "  ", "blank"), (4, None, "blank"), (5, "AMZN", "repeat"), (7, "", "blank"),
                       (8, "ABCDEFGHIJK", "too_long")]
    empty = spark.createDataFrame([], "line_no long, stock_symbol string")
    out = ingest.read_watchlist(empty)
    assert out.count() == 0 and out.columns == ["stock", "pos"]


def test_bar_dates_drop_the_offset(spark):
    df = spark.createDataFrame([("2024-01-31 00:00:00+09:00",), ("2024-01-31 23:30:00-05:00",),
                                ("2024-02-30 00:00:00+00:00",), ("garbage",), ("2024-01-31 24:00:00+00:00",),
                                ("2024-01-31 10:00:00+05:30",), ("2024-01-31 10:00:00+05:30\n",),
                                ("2024-01-31 10:00:00+19:00",)], "ts string")
    rows = df.select(local_date(F.col("ts")).alias("d"), parse_bar_ts(F.col("ts")).alias("p")).collect()
    assert rows[0].d == D("2024-01-31") and rows[1].d == D("2024-01-31")
    assert rows[0].p.offset_minutes == 540 and rows[0].p.utc_ts == dt.datetime(2024, 1, 30, 15, 0)
    assert rows[1].p.utc_ts == dt.datetime(2024, 2, 1, 4, 30)
    assert rows[5].p.offset_minutes == 330 and rows[5].p.local_ts == dt.datetime(2024, 1, 31, 10, 0)
    assert [r.p.bad for r in rows] == [False, False, True, True, True, False, True, False]
    assert rows[2].p.local_ts is None and rows[2].p.utc_ts is None


def test_trailing_eps_needs_consecutive_quarters(spark):
    def eps(dates):
        df = spark.createDataFrame([("A", D(d), 1.0) for d in dates], "stock string, date date, diluted_eps double")
        return {str(r.date): r.ttm_eps for r in valuation.trailing_eps(df).collect()}

    assert eps(["2023-03-31", "2023-06-30", "2023-09-30", "2023-12-30"])["2023-12-30"] == 4.0
    # The span of these four looks right, but the June quarter is missing.
    assert eps(["2023-03-31", "2023-09-30", "2023-11-15", "2023-12-31"])["2023-12-31"] is None


def test_watchlist_set_matches_numbered_watchlist(spark, odd):
    from tickframe.sources import landed
    watch = landed.watch_symbols(spark, odd)
    numbered = {r.stock for r in ingest.read_watchlist(watch).collect()}
    as_set = [r.stock for r in ingest.watchlist_set(watch).collect()]
    assert len(as_set) == len(set(as_set)) and set(as_set) == numbered
