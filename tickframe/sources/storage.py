"""Folder operations through Hadoop's FileSystem API, so they work on any Hadoop URI.

Outputs are published atomically: a job writes into an in-progress folder next to the
final one and renames it into place only when the write has finished.  Object stores
rename a folder file by file, so each output carries a marker with its number of files
and bytes: a restarted run keeps an output that matches its marker and replaces any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

INPROGRESS_DIR = "_inprogress"
MARKER = "_PUBLISHED"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, src_path = _fs_and_path(spark, src)
    _, dst_path = _fs_and_path(spark, dst)
    return bool(fs.rename(src_path, dst_path))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created itself in this run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one piece (used for commit markers)."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _contents(spark: SparkSession, path: str) -> tuple[int, int]:
    """Files and bytes under a folder."""
    fs, hpath = _fs_and_path(spark, path)
    summary = fs.getContentSummary(hpath)
    return int(summary.getFileCount()), int(summary.getLength())


def finished(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds an output as complete as its marker says."""
    marker = read_text(spark, f"{path}/{MARKER}")
    if not marker:
        return False
    files, size = _contents(spark, path)
    return marker == f"{files - 1} {size - len(marker)}"


def move_into_place(spark: SparkSession, folder: str, final_path: str) -> bool:
    """Mark the written ``folder`` as complete and give it its final name.

    Returns False, and removes ``folder``, when another attempt published the same output
    first.  An incomplete folder under the final name is kept aside, not deleted.
    """
    parent, name = final_path.rstrip("/").rsplit("/", 1)
    write_text(spark, f"{folder}/{MARKER}", "{} {}".format(*_contents(spark, folder)))
    if finished(spark, final_path):
        delete_own(spark, folder)
        return False
    mkdirs(spark, f"{parent}/{INPROGRESS_DIR}")
    if exists(spark, final_path):
        rename(spark, final_path, f"{parent}/{INPROGRESS_DIR}/{name}.partial-{uuid.uuid4().hex}")
    moved = rename(spark, folder, final_path)
    # Renaming to a folder that has just appeared moves the source inside it.
    inside = f"{final_path}/{folder.rsplit('/', 1)[1]}"
    if moved and not exists(spark, inside):
        return True
    delete_own(spark, inside if moved else folder)
    if finished(spark, final_path):
        return False
    raise OSError(f"could not publish {final_path}")


def publish(spark: SparkSession, final_path: str, write: Callable[[str], None]) -> bool:
    """Run ``write(tmp_path)`` and move the finished folder to ``final_path``.

    Returns False without writing when ``final_path`` is already finished (outputs are
    immutable once published).  A failed write leaves only its own in-progress folder,
    which is removed before the error propagates.
    """
    if finished(spark, final_path):
        return False
    parent, name = final_path.rstrip("/").rsplit("/", 1)
    tmp = f"{parent}/{INPROGRESS_DIR}/{name}.{uuid.uuid4().hex}"
    try:
        write(tmp)
        return move_into_place(spark, tmp, final_path)
    except BaseException:
        delete_own(spark, tmp)
        raise


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def size_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a file or folder (from the file system's metadata)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())
