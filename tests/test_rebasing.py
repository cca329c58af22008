"""Prices of several landings on one basis; yearly return and risk."""

import datetime as dt
import math

import pytest

from tests.compare import duckdb_rows
from tickframe import schemas
from tickframe.plans import rebasing


def bars(spark, rows):
    """Made-up bars from (bar_seq, stock, landing day, bar day, close)."""
    return spark.createDataFrame(
        [(seq, stock, f"2024-01-{day:02} 00:00:00-05:00", close, close, close, close, 7.0, 0.0, 0.0, dt.datetime(2024, 3, at))
         for seq, stock, at, day, close in rows], schemas.PRICE_BARS)


def closes(df):
    return {(r.stock, r.date.day): (r.bar_seq, r.factor, r.close) for r in df.collect()}


HISTORY = [(1, "A", 1, 1, 100.0), (2, "A", 1, 2, 110.0), (3, "A", 1, 3, 120.0),
           # A split in two: the last shared day with both closes is the 2nd.
           (4, "A", 2, 2, 55.0), (5, "A", 2, 3, float("nan")), (6, "A", 2, 4, 65.0),
           # Nothing in common with the landing before.
           (7, "A", 3, 6, 70.0), (8, "A", 3, 6, 71.0),
           # Prices a tenth higher.
           (9, "A", 4, 6, 78.1), (10, "A", 4, 7, 80.0), (11, "B", 4, 1, 5.0)]


def test_hand_worked_landings(spark):
    found = closes(rebasing.rebased_price_history(bars(spark, HISTORY)))
    assert found == {
        ("A", 1): (1, pytest.approx(0.55), pytest.approx(55)), ("A", 2): (4, pytest.approx(1.1), pytest.approx(60.5)),
        ("A", 3): (5, pytest.approx(1.1), None), ("A", 4): (6, pytest.approx(1.1), pytest.approx(71.5)),
        ("A", 6): (9, 1.0, 78.1), ("A", 7): (10, 1.0, 80.0), ("B", 1): (11, 1.0, 5.0)}


def test_landing_the_last_prices_again_changes_only_their_numbers(spark):
    again = [(seq + 20, stock, 5, day, close) for seq, stock, at, day, close in HISTORY if at == 4]
    before, after = (closes(rebasing.rebased_price_history(bars(spark, rows))) for rows in (HISTORY, HISTORY + again))
    assert {k: v[1:] for k, v in before.items()} == {k: v[1:] for k, v in after.items()}


def same_rows(df, tables, sql, keys):
    columns, expected = duckdb_rows(tables, sql)
    assert df.columns == columns
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}
    assert len(got) == len(expected)
    for row in expected:
        for a, b in zip(got[row[:keys]], row[keys:], strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (row, got[row[:keys]])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_both_jobs_equal_their_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    same_rows(rebasing.rebased_price_history_job(spark, folder), folder, rebasing.REBASED_PRICE_HISTORY_SQL, 2)
    same_rows(rebasing.yearly_risk_job(spark, folder), folder, rebasing.YEARLY_RISK_SQL, 2)


def test_yearly_risk_by_hand(spark):
    days = [dt.date(2023, 12, 29), dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2025, 1, 2)]
    rows = [("A", d, c) for d, c in zip(days, (100.0, 50.0, 75.0, 90.0), strict=True)] + [("B", days[0], 1.0), ("B", days[1], 1.5)]
    found = {(r.stock, r.year): r for r in rebasing.yearly_risk(
        spark.createDataFrame(rows, "stock string, date date, close double")).collect()}
    assert set(found) == {("A", 2024), ("A", 2025), ("B", 2024)}
    year = found["A", 2024]
    assert (year.days, year.total_return, year.max_drawdown) == (2, pytest.approx(-0.25), -0.5)
    # The stock returned -0.5 and 0.5, the market 0 and 0.5.
    assert (year.volatility, year.beta) == (pytest.approx(math.sqrt(0.5)), pytest.approx(2))
    assert (found["A", 2025].volatility, found["A", 2025].beta, found["A", 2025].max_drawdown) == (None, None, 0)
