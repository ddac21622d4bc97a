"""File system helpers for any storage that Spark can access: local disk, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden, or [] if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


@contextmanager
def temporary_folder(
    spark: SparkSession, prefix: str, keep_after_failure: bool = False
) -> Iterator[str]:
    """Yield a temporary directory path made of `prefix` and a random suffix.

    The directory is deleted on exit, unless the block raises and `keep_after_failure` is set.
    """
    folder = prefix + uuid.uuid4().hex
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    succeeded = False
    try:
        yield folder
        succeeded = True
    finally:
        if succeeded or not keep_after_failure:
            fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system. Raise if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a schema. The file must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_note`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def path_segment(label: str, value: str) -> str:
    """Build a URL-encoded `label=value` directory name, safe for values with colons, slashes or leading dots."""
    return f"{label}={quote(value, safe='')}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
