"""Screening tables against SQL over the landed tables, and against hand-worked rows."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tickframe.plans import screening

CASES = [
    (screening.daily_valuation_job, screening.DAILY_VALUATION_SQL),
    (screening.pe_quintile_returns_job, screening.PE_QUINTILE_RETURNS_SQL),
    (screening.price_versions_job, screening.PRICE_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def day(text):
    return dt.date.fromisoformat(text)


def test_scorecard_of_hand_worked_rows(spark):
    bars = spark.createDataFrame([
        ("A", day("2022-12-31"), 99.0, 1.0, 50.0),   # 365 days before the last close: outside the year
        ("A", day("2023-01-01"), 30.0, 9.0, 20.0),
        ("A", day("2023-12-31"), 25.0, None, 21.0),
        ("A", day("2024-01-02"), 80.0, 2.0, None),   # no close: not the last date, and after it
        ("B", day("2024-01-02"), 5.0, 4.0, None),    # never a close: no row
        ("C", day("2024-01-02"), None, None, 7.0),
    ], "stock string, date date, high double, low double, close double")
    quotes = spark.createDataFrame([
        ("A", day("2024-01-01"), 11.0, "1.5B USD", "0.40%"), ("A", day("2024-01-02"), 12.0, "2,500.5M USD", "0.52%"),
        ("C", day("2024-01-02"), None, "about 3B", "-%"),
    ], "stock string, date date, pe_ratio double, market_cap string, dividend string")
    yearly = spark.createDataFrame([
        ("A", day("2021-12-31"), 1.0, 1.0), ("A", day("2022-12-31"), 40.0, 80.0), ("A", day("2023-12-31"), 50.0, 100.0),
        ("C", day("2023-12-31"), 5.0, 0.0),
    ], "stock string, date date, gross_profit double, total_revenue double")
    rows = {r.stock: tuple(r)[1:] for r in screening.stock_scorecard(bars, quotes, yearly).collect()}
    assert rows == {
        "A": (day("2023-12-31"), 21.0, 30.0, 9.0, 12.0, 2_500_500_000.0, 0.52, 0.5, 0.25),
        "C": (day("2024-01-02"), 7.0, None, None, None, None, None, None, None),
    }


def test_scorecard_covers_every_stock_with_a_close(spark, odd):
    bars = screening._cleaned_bars(spark, odd, screening.watched_stocks(spark, odd))
    expected = {r.stock for r in bars.where("close is not null").select("stock").distinct().collect()}
    rows = screening.stock_scorecard_job(spark, odd).collect()
    assert sorted(r.stock for r in rows) == sorted(expected)
    assert any(r.market_cap for r in rows) and any(r.gross_margin for r in rows)


def test_returning_values_start_a_new_version(spark):
    at = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    nan = float("nan")
    rows = [(1, at[0], 1.0, None), (2, at[1], 1.0, nan), (3, at[2], 2.0, None), (4, at[3], 1.0, None)]
    bars = spark.createDataFrame(
        [(seq, "A", "2024-01-01 00:00:00-05:00", when, price, price, price, price, volume) for seq, when, price, volume in rows],
        "bar_seq long, stock string, ts string, fetched_at timestamp, open double, high double, low double, close double, "
        "volume double")
    got = [(r.version, r.valid_from, r.valid_to, r.landings, r.open, r.volume)
           for r in screening.price_versions(bars).orderBy("version").collect()]
    assert got == [(1, at[0], at[2], 2, 1.0, None), (2, at[2], at[3], 1, 2.0, None), (3, at[3], None, 1, 1.0, None)]
