"""What changed in the exports between two daily runs.

Downstream tables can then be updated from the changed rows alone.  Rows are compared as a
whole, without the id, which shifts whenever earlier rows appear; equal rows are counted,
so a repeated row that appears once more is a change too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.plans import exports
from tickframe.plans.refresh import EXPORT_NAMES, RunLayout
from tickframe.session import run_concurrently
from tickframe.sources import storage


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of which the two tables hold different numbers, and ``copies``: how many more ``after`` has.

    Equal rows cancel out in one aggregate, mostly before the shuffle when one task reads both.
    """
    rows = after.withColumn("copies", F.lit(1)).unionByName(before.withColumn("copies", F.lit(-1)))
    return rows.groupBy(*after.columns).agg(F.sum("copies").alias("copies")).where("copies != 0")


def export_changes(spark: SparkSession, base: str, previous: dt.datetime, current: dt.datetime) -> DataFrame:
    """Compare the exports of the runs ``previous`` and ``current`` in ``base``.

    The changed rows themselves are stored as ``<base>/changes/<previous>_<current>/<export>``
    with the column copies: positive for rows to add, negative for rows to remove.  Returns
    per export, stock and date how many rows were added and removed.
    """
    runs = [RunLayout(base, run_ts) for run_ts in (previous, current)]
    for run in runs:
        missing = [n for n in EXPORT_NAMES if not storage.finished(spark, exports.export_path(run.base, n, run.run_ts))]
        if missing:
            raise ValueError(f"the run of {run.run_ts} has not finished {', '.join(missing)}")
    folder = f"{runs[0].base}/changes/" + "_".join(exports.stamp(run.run_ts) for run in runs)

    def compare(name: str) -> DataFrame:
        columns = [c for c in schemas.EXPORTS[name][0] if c != "id"]
        before, after = (spark.read.parquet(run.exported_table(name)).select(*columns) for run in runs)
        storage.publish(spark, f"{folder}/{name}", lambda tmp: changed_rows(before, after).write.parquet(tmp))
        more = F.col("copies")
        return spark.read.parquet(f"{folder}/{name}").groupBy(F.lit(name).alias("export"), "stock", "formatted_date").agg(
            F.sum(F.when(more > 0, more).otherwise(0)).alias("added"), F.sum(F.when(more < 0, -more).otherwise(0)).alias("removed"))

    first, *others = run_concurrently([lambda n=name: compare(n) for name in EXPORT_NAMES])
    for other in others:
        first = first.union(other)
    return first
