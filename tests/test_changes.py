"""Differences between the exports of two daily runs."""

import datetime as dt
import os

import pytest

from tickframe.plans import changes

FIRST, SECOND = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1)


def test_repeated_rows_are_counted(spark):
    before = spark.createDataFrame([("A", 1.0), ("A", 1.0), ("B", None), ("C", 2.0)], "stock string, close double")
    after = spark.createDataFrame([("A", 1.0), ("B", None), ("B", None), ("C", 2.5)], "stock string, close double")
    rows = changes.changed_rows(before, after).collect()
    assert sorted(map(tuple, rows), key=str) == [("A", 1.0, -1), ("B", None, 1), ("C", 2.0, -1), ("C", 2.5, 1)]
