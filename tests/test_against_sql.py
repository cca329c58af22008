"""Each job against its DuckDB statement, on the regular and the odd tables."""

import pytest

from tests.compare import assert_same_rows
from tickframe.plans import  quotes, valuation


def test_pe_ratios_file_order(spark, sf001):
    assert_same_rows(valuation.pe_ratios_job(spark, sf001), sf001, valuation.PE_RATIOS_SQL + "", ordered=False)
    rows = valuation.pe_ratios_job(spark, sf001).collect()
    keys = [(r.stock, r.formatted_date) for r in rows]
    assert keys == sorted(keys)
