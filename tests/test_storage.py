"""Publishing outputs: written aside, renamed into place, never half-visible."""

import os

import pytest

from tickframe.sources import storage


def test_publish_once_and_skip_finished(spark, scratch):
    final = f"{scratch}/out/table"
    df = spark.range(5)
    assert storage.publish(spark, final, lambda tmp: df.write.parquet(tmp))
    assert spark.read.parquet(final).count() == 5
    # A second attempt finds the finished output and leaves it alone.
    assert not storage.publish(spark, final, lambda tmp: spark.range(7).write.parquet(tmp))
    assert spark.read.parquet(final).count() == 5


def test_failed_write_leaves_nothing_under_final_name(spark, scratch):
    final = f"{scratch}/out/broken"

    def failing(tmp):
        spark.range(3).write.parquet(tmp)
        raise RuntimeError("write interrupted")

    with pytest.raises(RuntimeError):
        storage.publish(spark, final, failing)
    assert not os.path.exists(final)
    assert os.listdir(f"{scratch}/out/_inprogress") == []
    # A restart then publishes normally.
    assert storage.publish(spark, final, lambda tmp: spark.range(3).write.parquet(tmp))
    assert spark.read.parquet(final).count() == 3


def test_partial_folder_under_the_final_name_is_replaced(spark, scratch):
    final = f"{scratch}/out/table"
    storage.publish(spark, final, lambda tmp: spark.range(8).repartition(4).write.parquet(tmp))
    lost = next(n for n in os.listdir(final) if n.startswith("part-"))
    os.remove(f"{final}/{lost}")  # as if the run had stopped while its files were being copied
    assert not storage.finished(spark, final)
    assert storage.publish(spark, final, lambda tmp: spark.range(8).write.parquet(tmp))
    assert storage.finished(spark, final) and spark.read.parquet(final).count() == 8


def test_competing_attempts_leave_one_clean_output(spark, scratch):
    final = f"{scratch}/out/table"

    def slower(tmp):
        spark.range(3).write.parquet(tmp)
        assert storage.publish(spark, final, lambda other: spark.range(5).write.parquet(other))

    assert not storage.publish(spark, final, slower)
    assert storage.finished(spark, final) and spark.read.parquet(final).count() == 5
    assert not [n for n in os.listdir(final) if os.path.isdir(f"{final}/{n}")]
    assert os.listdir(f"{scratch}/out/_inprogress") == []


def test_text_files_and_sizes(spark, scratch):
    path = f"{scratch}/marks/_WATERMARK"
    storage.write_text(spark, path, "42")
    assert storage.read_text(spark, path) == "42"
    assert storage.read_text(spark, f"{scratch}/marks/missing") is None
    assert storage.size_bytes(spark, f"{scratch}/marks") == 2
    assert storage.size_bytes(spark, f"{scratch}/nothing") == 0
    assert storage.list_names(spark, f"{scratch}/marks") == ["_WATERMARK"]
    assert storage.is_dir(spark, f"{scratch}/marks") and not storage.is_dir(spark, path)


def test_versioned_tables_newest_wins(spark):
    from tickframe.plans import tables
    name = "test_versions"
    first = tables.store_version(spark, spark.range(2), name)
    second = tables.store_version(spark, spark.range(5), name)
    assert first.count() == 2 and second.count() == 5
    assert tables.latest_version(spark, name).count() == 5
    assert tables.latest_version(spark, "never_stored") is None
