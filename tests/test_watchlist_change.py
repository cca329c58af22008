"""Cleaned tables that follow an edited watchlist."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tickframe.plans.ingest import watched_stocks
from tickframe.plans.watchlist_change import CleanedTables, watchlist_change
from tickframe.sources import landed, storage

TABLES = ["prices", "statements", "quotes", "pe_ratios"]


def contents(tables):
    return {name: normalize(getattr(tables, name)().collect()) for name in TABLES}


def names(spark, base):
    return {name: storage.list_names(spark, f"{base}/{name}") for name in TABLES}


@pytest.fixture(scope="module")
def lists(spark, odd):
    stocks = sorted(r.stock for r in watched_stocks(spark, odd).collect())
    assert len(stocks) > 5
    return [spark.createDataFrame([(s,) for i, s in enumerate(stocks) if i % 4 != left_out], "stock string") for left_out in (1, 2)]


def test_changed_tables_equal_those_built_from_nothing(spark, odd, lists, scratch):
    old, new = lists
    changed, fresh = CleanedTables(spark, odd, f"{scratch}/changed"), CleanedTables(spark, odd, f"{scratch}/fresh")
    changed.merge(old)
    report = {r.stock: r for r in watchlist_change(changed, old, new).collect()}
    fresh.merge(new)
    expected = contents(fresh)
    assert contents(changed) == expected and all(expected.values())

    before, after = ({r.stock for r in df.collect()} for df in lists)
    assert {s: r.change for s, r in report.items()} == {
        s: "kept" if s in before and s in after else "added" if s in after else "removed" for s in before | after}
    assert sum(r.price_rows for r in report.values()) == fresh.prices().count()
    assert sum(r.yearly_rows + r.quarterly_rows for r in report.values()) == fresh.statements().count()
    assert all(r.price_rows == r.quote_rows == r.pe_rows == 0 for r in report.values() if r.change == "removed")

    stored = names(spark, f"{scratch}/changed")
    changed.change(new)
    assert names(spark, f"{scratch}/changed") == stored  # an unchanged list writes nothing
    changed.change(old)  # symbols come back with all their rows
    back = CleanedTables(spark, odd, f"{scratch}/back")
    back.merge(old)
    assert contents(changed) == contents(back)


def test_later_runs_go_on_from_the_changed_tables(spark, odd, lists, scratch):
    """A first part of the landed rows is merged, then the list changes, then the rest arrives."""
    old, new = lists
    early = f"{scratch}/early"
    for name, sequence in (("price_bars", "bar_seq"), ("statement_lines", "fetch_no"), ("quote_pages", "page_seq")):
        rows = landed.read_landed(spark, odd, name)
        middle = rows.approxQuantile(sequence, [0.5], 0.01)[0]
        rows.where(F.col(sequence) <= middle).write.parquet(landed.table_path(early, name))
    base = f"{scratch}/tables"
    first = CleanedTables(spark, early, base)
    first.merge(old)
    first.change(new)
    later = CleanedTables(spark, odd, base)
    later.merge(new)
    fresh = CleanedTables(spark, odd, f"{scratch}/fresh")
    fresh.merge(new)
    assert contents(later) == contents(fresh)
