"""Properties of cleaning on generated staged rows: brute-force equal, idempotent, and
independent of how the rows are partitioned."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tickframe.plans import cleaning

METRIC = st.one_of(st.none(), st.sampled_from([0.0, -1.5, 2.25, 10.0]))
ROW = st.tuples(st.sampled_from(["AAA", "BBB", "AAA "]), st.integers(0, 3), METRIC, METRIC, METRIC)
SCHEMA = ("id long, date date, gross_profit double, total_revenue double, diluted_eps double, "
          "stock string")


def brute_force(rows):
    kept = [r for r in rows if any(v is not None for v in r[2:5])]
    best = {}
    for r in kept:
        key = (r[5], r[1])
        if key not in best or r[0] < best[key][0]:
            best[key] = r
    return sorted(r + (r[1],) for r in best.values())


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(ROW, max_size=40), partitions=st.integers(1, 5))
def test_clean_income(spark, rows, partitions):
    day = dt.date(2024, 1, 31)
    staged = [(i, day + dt.timedelta(days=d), g, r, e, s) for i, (s, d, g, r, e) in enumerate(rows)]
    df = spark.createDataFrame(staged, SCHEMA).repartition(partitions)
    once = cleaning.clean(df, drop_empty=True)
    got = sorted(tuple(r) for r in once.collect())
    assert got == brute_force(staged)
    twice = cleaning.clean(once.drop("formatted_date").repartition(3), drop_empty=True)
    assert sorted(tuple(r) for r in twice.collect()) == got
