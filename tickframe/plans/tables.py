"""Versioned tables in the shared work folder.

A job that stores its result publishes it as a new version of a named table under
``<spark.checkpoint.dir>/tables/<name>/``: written aside and renamed into place, so the
newest version replaces the previous one for readers without ever exposing a partial
table.  Versions sort by their UTC time stamp.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import work_dir
from tickframe.sources import storage

log = logging.getLogger(__name__)


def table_root(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/tables/{name}"


def new_version(spark: SparkSession, name: str) -> str:
    """The path for the next version of table ``name``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_root(spark, name)}/{stamp}-{uuid.uuid4().hex[:8]}"


def store_version(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the newest version of table ``name``; return it read back."""
    path = new_version(spark, name)
    storage.publish(spark, path, lambda tmp: df.write.parquet(tmp))
    log.info("stored %s at %s", name, path)
    return spark.read.parquet(path)


def latest_version(spark: SparkSession, name: str) -> DataFrame | None:
    """The newest stored version of table ``name``, or None before the first one."""
    root = table_root(spark, name)
    for version in reversed(storage.list_names(spark, root)):
        if not version.startswith("_") and storage.finished(spark, f"{root}/{version}"):
            return spark.read.parquet(f"{root}/{version}")
    return None
