"""Staging tables in a relational database through Spark's JDBC source and sink.

Parquet folders published by rename are the default staging store; these helpers let a
deployment keep staged tables in a database instead.  The JDBC driver comes from the
deployment (``spark.jars``); none is bundled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_staged(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10_000, writers: int | None = None) -> None:
    """Replace ``table`` with ``df`` using batched inserts.

    ``writers`` caps the number of concurrent connections (one per partition).  The
    table is truncated rather than dropped, so its declared column types stay.  A failed
    overwrite leaves the table partly written: validate rows (``staging.check_limits``)
    before calling this.
    """
    out = df.coalesce(writers) if writers else df
    options = {**properties, "batchsize": str(batch_size), "truncate": "true"}
    out.write.jdbc(url, table, mode="overwrite", properties=options)


def read_staged(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                id_column: str = "id", partitions: int = 8) -> DataFrame:
    """Read a staged table in ``partitions`` parallel range scans over its id column."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds",
        properties=properties,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=id_column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=properties,
    )
