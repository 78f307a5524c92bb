"""File-level operations on input files: listing, landing, archiving and unpacking.

A file listing is a DataFrame with ``path`` and the file identity columns, so files can be selected
with a join. File contents are streamed on the executors. Every step is idempotent, which makes it
safe under task retries and speculative execution.
"""

import hashlib
import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from levyline.functions import keys
from levyline.schema import FILE_COLUMNS
from levyline.session import ship_module_to_executors
from levyline.sources import filesystem
from levyline.sources.scratch import materialize
from levyline.sources.sizes import repartition_if_small

ship_module_to_executors(__name__)

LISTING_COLUMNS = (*FILE_COLUMNS, "path")
_BUFFER_BYTES = 1 << 20
_BATCH_ROWS = 10_000
# Connecting to an object store is slow, so connections are cached per folder.
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def list_csv_files(
    spark: SparkSession, input_path: str, required: bool = True
) -> DataFrame:
    """List a single file, or a folder's ``*.csv`` files non-recursively, including empty files.

    A task streams the listing into a materialized table, so it is never held on the driver. Raises
    ``FileNotFoundError`` if ``required`` is set and the path is missing or contains no CSV files.
    """
    root = filesystem.qualify_path(spark, input_path)
    if required and not filesystem.exists(spark, root):
        raise FileNotFoundError(f"The input {input_path} does not exist")
    schema_ddl = "file_name string, file_size bigint, file_mtime timestamp, path string"
    files = map_files(
        spark.range(1, numPartitions=1), lambda _: _entries(root), schema_ddl
    )
    listing = materialize(files.withColumn("file_id", keys.file_id()))
    if required and listing.isEmpty():
        raise FileNotFoundError(f"The input folder {input_path} holds no CSV file")
    return listing


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Lazily copy files into a folder byte for byte, preserving modification times where supported.

    In the result, ``path``, ``file_size`` and ``sha256`` describe the copy as read back.
    ``origin`` and ``origin_state`` let ``archive`` identify the source file. The job fails if a file has
    changed since it was listed or checked.
    """
    target_dir = _prepare_folder(files.sparkSession, folder)

    def copy_and_verify(file: dict) -> Iterator[dict]:
        source_path = file["path"]
        target_path = f"{target_dir}/{file['file_name']}"
        signature = file.get("checked_state") or get_file_signature(source_path)
        with open_file(source_path) as source, create_file(target_path) as target:
            shutil.copyfileobj(source, target, _BUFFER_BYTES)
        size, digest = _compute_size_and_checksum(target_path)
        if size != file["file_size"] or signature != get_file_signature(source_path):
            raise OSError(f"{source_path} changed while it was being loaded")
        _set_mtime(target_path, file["micros"])
        yield file | {
            "path": target_path,
            "sha256": digest,
            "origin": source_path,
            "origin_state": signature,
        }

    files_with_micros = spread(files).selectExpr(
        "*", "unix_micros(file_mtime) AS micros"
    )
    return map_files(
        files_with_micros,
        copy_and_verify,
        f"{files.schema.toDDL()}, sha256 string, origin string, origin_state string",
    )


def archive(landed_files: DataFrame, folder: str) -> None:
    """Move the originals of landed files to an archive folder on the same file system.

    A source file that has been replaced since landing is left in place for the next run.
    """
    move(
        landed_files.selectExpr(
            "file_id", "file_name", "origin AS path", "origin_state"
        ),
        folder,
    )


def move(files: DataFrame, folder: str) -> None:
    """Move files within a file system, skipping any that are missing or do not match a given ``origin_state``."""
    target_dir = _prepare_folder(files.sparkSession, folder)

    def move_file(file: dict) -> Iterable[dict]:
        source_fs, source_path = resolve_arrow_path(file["path"])
        target_fs, target_path = resolve_arrow_path(f"{target_dir}/{file['file_name']}")
        if not source_fs.equals(target_fs):
            raise OSError(f"{target_dir} is not on the file system of {file['path']}")
        if source_fs.get_file_info(source_path).is_file and file.get(
            "origin_state"
        ) in (None, get_file_signature(file["path"])):
            source_fs.move(source_path, target_path)
        return ()

    _force_evaluation(map_files(spread(files), move_file, "file_name string"))


def copy_folders(spark: SparkSession, source_to_target: Mapping[str, str]) -> None:
    """Copy each source folder's data files to its target folder, byte for byte. Paths must be fully qualified."""

    def list_data_files(folder_pair: dict) -> Iterator[dict]:
        target_fs, target_dir = resolve_arrow_path(folder_pair["target"])
        target_fs.create_dir(target_dir)
        for entry in _list_entries(*resolve_arrow_path(folder_pair["source"])):
            if entry.is_file and not entry.base_name.startswith(("_", ".")):
                yield {
                    column: f"{folder}/{entry.base_name}"
                    for column, folder in folder_pair.items()
                }

    def copy_file(file: dict) -> Iterable[dict]:
        with open_file(file["source"]) as source, create_file(file["target"]) as target:
            shutil.copyfileobj(source, target, _BUFFER_BYTES)
        return ()

    if source_to_target:
        folder_pairs = spark.createDataFrame(
            pa.table(
                {"source": [*source_to_target], "target": [*source_to_target.values()]}
            )
        )
        files = map_files(folder_pairs, list_data_files, folder_pairs.schema.toDDL())
        _force_evaluation(
            map_files(
                files.repartition(spark.sparkContext.defaultParallelism, "source"),
                copy_file,
                "source string",
            )
        )


def place(
    files: DataFrame, folder: str, relative_path_expr: str = "file_name"
) -> DataFrame:
    """Create ``folder`` and set each file's ``path`` under it using the SQL expression ``relative_path_expr``."""
    root = _prepare_folder(files.sparkSession, folder)
    return files.withColumn(
        "path", F.concat(F.lit(f"{root}/"), F.expr(relative_path_expr))
    )


def write_files(files: DataFrame) -> None:
    """Write each row's ``content`` to its ``path``, preserving ``file_mtime`` on mounted file systems."""

    def write_file(file: dict) -> Iterable[dict]:
        if "/" in file["file_name"] or file["file_name"] in ("", ".", ".."):
            raise ValueError(f"Not a plain file name: {file['file_name']!r}")
        arrow_fs, arrow_path = resolve_arrow_path(file["path"])
        arrow_fs.create_dir(arrow_path.rpartition("/")[0])
        with create_file(file["path"]) as target:
            target.write(file["content"])
        _set_mtime(file["path"], file["micros"])
        return ()

    files_to_write = files.selectExpr(
        "path", "file_name", "content", "unix_micros(file_mtime) AS micros"
    )
    _force_evaluation(
        map_files(repartition_if_small(files_to_write), write_file, "file_name string")
    )


def supports_set_mtime(qualified_path: str) -> bool:
    """Return whether the path's file system allows setting modification times. Object stores set their own."""
    return qualified_path.startswith("file:")


def map_files(
    files: DataFrame, func: Callable[[dict], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each file on the executors and return the rows it yields."""
    return map_file_partitions(
        files,
        lambda partition: (row for file in partition for row in func(file)),
        schema_ddl,
    )


def map_file_partitions(
    files: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition of files on the executors and return the rows it yields."""
    output_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = func(file for batch in batches for file in batch.to_pylist())
        for chunk in batched(rows, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return files.mapInArrow(process_partition, output_schema)


def spread(files: DataFrame) -> DataFrame:
    """Repartition files across all cores. The listing is small, but each row is expensive to process."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_id"
    )


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path."""
    folder, _, name = re.sub("^s3[an]:", "s3:", qualified_path).rpartition("/")
    if folder not in _connections:
        _connections[folder] = fs.FileSystem.from_uri(quote(f"{folder}/", safe="/:@"))
    arrow_fs, arrow_dir = _connections[folder]
    return arrow_fs, f"{arrow_dir.rstrip('/')}/{name}"


def get_file_signature(path: str) -> str:
    """Return a signature of the file's size and exact modification time, for change detection."""
    arrow_fs, arrow_path = resolve_arrow_path(path)
    file_info = arrow_fs.get_file_info(arrow_path)
    return f"{file_info.size}:{file_info.mtime_ns}"


def open_file(path: str) -> pa.NativeFile:
    """Open a file as a binary input stream."""
    arrow_fs, arrow_path = resolve_arrow_path(path)
    return arrow_fs.open_input_stream(arrow_path, compression=None)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a staging file that is moved to ``path`` once the write completes."""
    arrow_fs, arrow_path = resolve_arrow_path(path)
    staging_path = f"{arrow_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    arrow_fs.move(staging_path, arrow_path)


def _entries(root: str) -> Iterator[dict]:
    arrow_fs, arrow_path = resolve_arrow_path(root)
    if (root_info := arrow_fs.get_file_info(arrow_path)).is_file:
        folder = root.rpartition("/")[0]
        entries = [root_info]
    elif root_info.type == fs.FileType.NotFound:
        return
    else:
        folder = root
        entries = (
            e
            for e in _list_entries(arrow_fs, arrow_path)
            if e.is_file and e.base_name.endswith(".csv")
        )
    for entry in entries:
        name = entry.base_name
        mtime_micros = entry.mtime_ns // 1000
        yield {
            "file_name": name,
            "file_size": entry.size,
            "file_mtime": mtime_micros,
            "path": f"{folder}/{name}",
        }


def _list_entries(arrow_fs: fs.FileSystem, folder: str) -> Iterable[fs.FileInfo]:
    """List a folder's entries, lazily on mounted file systems and eagerly through Arrow on others."""
    if isinstance(arrow_fs, fs.LocalFileSystem):
        return (arrow_fs.get_file_info(entry.path) for entry in os.scandir(folder))
    return arrow_fs.get_file_info(fs.FileSelector(folder))


def _set_mtime(path: str, mtime_micros: int) -> None:
    if supports_set_mtime(path):
        os.utime(resolve_arrow_path(path)[1], ns=(mtime_micros * 1000,) * 2)


def _prepare_folder(spark: SparkSession, folder: str) -> str:
    filesystem.make_folder(spark, folder)
    return filesystem.qualify_path(spark, folder)


def _compute_size_and_checksum(path: str) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    with open_file(path) as stream:
        while chunk := stream.read(_BUFFER_BYTES):
            size += len(chunk)
            digest.update(chunk)
    return size, digest.hexdigest()


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
