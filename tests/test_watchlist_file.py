"""A watchlist supplied as a CSV file."""

import datetime as dt

import pytest
from tickframe.plans.ingest import read_watchlist_csv


def symbols(spark, scratch, data: bytes):
    path = f"{scratch}/watchlist.csv"
    with open(path, "wb") as out:
        out.write(data)
    rows = read_watchlist_csv(spark, path).collect()
    return [r.stock for r in sorted(rows, key=lambda r: r.pos)], sorted(r.pos for r in rows)


# Made-up file: blank lines, repeats, outer spaces, quotes and a quoted line break.
LINES = ["stock_symbol", "ABC", "", "NA", "ABC", "   ", "ABC ", " abc", '"A,""B"', '"X\nY"', "ZED"]
KEPT = ["ABC", "NA", "ABC ", " abc", 'A,"B', "X\nY", "ZED"]


@pytest.mark.parametrize("start, end", [("", "\n"), ("\ufeff", "\n"), ("", "\r\n"), ("\ufeff", "\r\n")])
def test_symbols_keep_text_and_file_order(spark, scratch, start, end):
    data = (start + end.join(LINES) + end).encode()
    assert symbols(spark, scratch, data) == (KEPT, list(range(len(KEPT))))


def test_other_columns_are_ignored(spark, scratch):
    assert symbols(spark, scratch, b"note,stock_symbol\nfirst,B\n,A\nlast,\n") == (["B", "A"], [0, 1])


def test_header_only_and_missing_column(spark, scratch):
    assert symbols(spark, scratch, b"stock_symbol\n") == ([], [])
    with pytest.raises(ValueError, match="stock_symbol"):
        symbols(spark, scratch, b"ticker\nABC\n")
