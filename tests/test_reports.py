"""Reports without a SQL statement, checked against brute force over the same tables."""

import math
import os

import duckdb
import pytest

from tickframe.functions.html_panel import panel_pairs
from tickframe.plans import cleaning, ingest, quality, quotes, valuation


def _table(tables_dir, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")


def test_approx_distinct_symbols_by_month(spark, sf001):
    exact = {
        (y, m): n for y, m, n in _table(sf001, "price_bars").query(
            "b", "SELECT year(d), month(d), count(DISTINCT stock) FROM "
                 "(SELECT stock, TRY_CAST(substr(ts, 1, 10) AS DATE) AS d FROM b) WHERE d IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.year, r.month): r.symbols for r in quality.approx_distinct_symbols_by_month_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_pe_quantiles_ranks(spark, sf001):
    pe = [tuple(r) for r in valuation.pe_ratios_job(spark, sf001).collect()]
    by_year = {}
    for row in pe:
        if row[5] is not None:
            by_year.setdefault(row[6].year, []).append(row[5])
    got = {r.year: r for r in valuation.approx_pe_quantiles_job(spark, sf001).collect()}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        slack = math.ceil(0.01 * n)
        assert got[year].n == n
        for q, value in ((0.5, got[year].p50), (0.9, got[year].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_quote_snapshot_and_coverage(spark, odd):
    pages = _table(odd, "quote_pages").fetchall()
    symbols = {s: p for s, p in ingest.read_watchlist_job(spark, odd).collect()}
    has_panel = {}
    for seq, stock, fetched_at, url, status, html in pages:
        has_panel[seq] = panel_pairs(html) is not None
    valid = {stock for seq, stock, *_ in pages if has_panel[seq]}
    assert {r.stock for r in quotes.validate_symbols_job(spark, odd).collect()} == valid & set(symbols)
    good = [(stock, seq) for seq, stock, _, _, status, html in pages
            if status == 200 and has_panel[seq] and stock in symbols]
    snapshot = quotes.quote_statistics_job(spark, odd).collect()
    assert sorted(r.id for r in snapshot) == list(range(1, len(good) + 1))
    coverage = {r.stock: r for r in quality.symbol_coverage_job(spark, odd).collect()}
    assert set(coverage) == set(symbols)
    for stock, row in coverage.items():
        assert row.valid == (stock in valid)
        assert row.pages == sum(1 for p in pages if p[1] == stock)
        positive = [row.bar_days > 0, row.yearly_periods > 0, row.quarterly_periods > 0]
        assert row.status == ("ok" if all(positive) else "empty" if not any(positive) else "partial")


def test_scraped_vs_computed(spark, sf001):
    got = {r.stock: r for r in valuation.scraped_vs_computed_pe_job(spark, sf001).collect()}
    latest = {r.stock: r for r in valuation.latest_pe_per_stock_job(spark, sf001).collect()}
    snap = cleaning.clean_quote_snapshot_job(spark, sf001).collect()
    scraped = {}
    for r in sorted(snap, key=lambda r: (r.date, r.id)):
        scraped[r.stock] = r
    assert set(got) == set(latest) | set(scraped)
    for stock, row in got.items():
        s, c = scraped.get(stock), latest.get(stock)
        assert row.scraped_pe == (s.pe_ratio if s else None)
        assert row.computed_pe == (c.pe_ratio if c else None)
        if row.scraped_pe is None or not row.computed_pe:
            assert row.ratio is None
        else:
            assert row.ratio == row.scraped_pe / row.computed_pe


def test_statement_periods_maps(spark, odd):
    lines = _table(odd, "statement_lines").fetchall()
    expected = {}
    for line_seq, fetch_no, stock, freq, period_end, item, value, fetched_at in sorted(lines):
        entry = expected.setdefault((fetch_no, period_end), {})
        if item not in entry:
            entry[item] = None if value is None or math.isnan(value) else value
    got = {(r.fetch_no, r.period_end): r.items for r in ingest.statement_periods_job(spark, odd).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_trailing_pe_ratios(spark, request, tables):
    import datetime as dt
    sf001 = request.getfixturevalue(tables)
    quarterly = sorted(tuple(r) for r in cleaning.clean_quarterly_income_job(spark, sf001)
                       .select("stock", "date", "diluted_eps").collect())
    month_end = {(r.stock, r.date.year, r.date.month): r for r in valuation.month_end_prices_job(spark, sf001).collect()}
    expected = []
    for i, (stock, date, eps) in enumerate(quarterly):
        window = [q for q in quarterly[max(0, i - 3):i + 1] if q[0] == stock]
        ttm = None
        if len(window) == 4 and all(q[2] is not None for q in window) and \
                250 <= (date - window[0][1]).days <= 300:
            ttm = sum(q[2] for q in window)
        bar = month_end.get((stock, date.year, date.month))
        if bar is not None:
            pe = None if not ttm or bar.average_value is None else bar.average_value / ttm
            expected.append((stock, date, bar.average_value, ttm, pe, bar.date))
    got = [tuple(r) for r in valuation.trailing_pe_ratios_job(spark, sf001).collect()]
    assert len(got) == len(expected)

    def same(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    key = lambda r: (r[0], r[1])
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert all(same(a, b) for a, b in zip(g, e)), (g, e)
    assert any(r[3] is not None for r in got)
    assert isinstance(got[0][1], dt.date)


def test_price_history_by_month(spark, sf001):
    rows = cleaning.clean_price_history_job(spark, sf001).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.stock, r.date.year, r.date.month), []).append(r)
    got = {(r.stock, r.year, r.month): r for r in valuation.price_history_by_month_job(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, bars in groups.items():
        bars.sort(key=lambda b: b.date)
        g = got[key]
        opens, closes = ([v for b in bars if (v := b[c]) is not None] for c in ("open", "close"))
        assert (g.open, g.close) == ((opens or [None])[0], (closes or [None])[-1]) and g.days == len(bars)
        highs = [b.high for b in bars if b.high is not None]
        assert g.high == (max(highs) if highs else None)
