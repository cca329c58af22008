"""An idempotent upsert sink for streaming aggregations in update mode.

Each micro-batch's updated rows are published as their own folder, named by batch id:
written aside and renamed into place, and skipped when that batch was already published.
A replayed batch therefore changes nothing, and a batch cut off mid-write leaves only an
in-progress folder that readers ignore.  The table is read by keeping, per key, the
winning row over all folders; the aggregations that feed it only ever improve a key's row
(an earlier landing, a larger count), so the winner over all updates is the current value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickframe.sources import storage

BATCH_DIR = "batch_id"


def upsert_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{table_path.rstrip('/')}/{BATCH_DIR}={batch_id}"
        storage.publish(batch.sparkSession, target, lambda tmp: batch.write.parquet(tmp))
    return write_batch


def read_updates(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All written updates (without the batch folder column); empty before any batch."""
    if not storage.exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, {BATCH_DIR} bigint").parquet(table_path).drop(BATCH_DIR)
