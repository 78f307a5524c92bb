"""File and folder utilities built on the Hadoop FileSystem API that Spark uses for I/O."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def literal(path: str) -> str:
    """Escape glob characters in a path, for readers that accept glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
    return sorted(
        entry.getPath().getName() for entry in _glob_entries(spark, folder, pattern)
    )


def get_last_child(spark: SparkSession, folder: str, pattern: str = "*") -> str | None:
    """Return the last name in ``list_children`` order without fetching the others from the JVM."""
    matches = _glob_entries(spark, folder, pattern)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def _glob_entries(spark: SparkSession, folder: str, pattern: str):
    """Return the entries matching a glob pattern. Hadoop sorts them by name."""
    fs, hadoop_path = _resolve(spark, f"{literal(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def make_staging_path(folder: str) -> str:
    """Return a unique staging path next to ``folder`` that readers of the parent folder ignore."""
    return f"{folder.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def promote_staged_folder(
    spark: SparkSession, staging_path: str, folder: str, sibling_path: str | None = None
) -> None:
    """Rename a fully written staging folder to ``folder``, archiving any existing folder first."""
    archive_superseded(spark, folder, sibling_path)
    rename(spark, staging_path, folder)


def archive_superseded(
    spark: SparkSession, folder: str, sibling_path: str | None = None
) -> None:
    """Move a folder, if it exists, into ``_superseded`` next to it or ``sibling_path``, where readers ignore it."""
    if exists(spark, folder):
        parent = (sibling_path or folder).rpartition("/")[0]
        name = folder.rpartition("/")[2]
        make_folder(spark, f"{parent}/_superseded")
        rename(spark, folder, f"{parent}/_superseded/{name}-{uuid.uuid4().hex}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Fails if it already exists."""
    fs, staging_path = _resolve(spark, f"{path}.draft")
    stream = fs.create(staging_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, f"{path}.draft", path)


def make_temporary_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit, and return a callback to delete it earlier.

    Fails if the folder already exists, so cleanup never deletes pre-existing data.
    """
    fs, hadoop_path = _resolve(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup
