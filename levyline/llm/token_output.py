"""Tokenize a corpus into bit-packed shards of token ids, and read them back.

Spark range-partitions and sorts the documents, and each task streams its partition into one shard. A shard gets
its final name only when complete and is byte-identical across attempts, so failed tasks are safe to retry. The
Parquet table ``manifest`` is written last and lists the committed shards.
"""

import math
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from levyline.llm.batches import limit_arrow_batch_size
from levyline.llm.text_encoder import text_encoder
from levyline.llm.token_shards import ShardReader, required_bit_width, write_shard
from levyline.sources import filesystem
from levyline.sources.files import create_file, resolve_arrow_path

_MANIFEST_SCHEMA = "shard bigint, n_documents bigint, n_tokens bigint"


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 128 << 20,
    block_ids: int = 1 << 16,
) -> None:
    """Write each document's untruncated token ids, then ``end_id``, to a new folder in ascending ``doc_id`` order.

    ``tokenizer_path`` points to a JSON file for the tokenizers library; no special tokens are added. Null text is
    treated as empty, and null ``doc_id`` values sort last. Rows with a duplicate ``doc_id`` are all written, ordered
    by text hash. Empty input produces a manifest with no shards.
    """
    spark = docs_df.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds tokens")
    filesystem.make_folder(spark, folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = required_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["doc_id"], batch["text"], strict=True)
        )
        if (first_row := next(rows, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        encode = text_encoder(tokenizer_json, end_id)
        documents = (
            (doc_id.as_py(), encode(text.as_py() or ""))
            for doc_id, text in chain([first_row], rows)
        )
        with create_file(shard_path(folder, shard_id)) as stream:
            n_documents, n_tokens = write_shard(stream, documents, bit_width, block_ids)
        yield pa.record_batch(
            {"shard": [shard_id], "n_documents": [n_documents], "n_tokens": [n_tokens]}
        )

    limit_arrow_batch_size(spark)
    parallelism = spark.sparkContext.defaultParallelism
    text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = parallelism * math.ceil(text_bytes / shard_text_bytes / parallelism)
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = (
        docs_df.selectExpr(
            "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS text_hash"
        )
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, adding its ``start`` offset: the total token count of all preceding shards."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        filesystem.literal(f"{folder}/manifest")
    )
    return manifest_df.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens``, ``ids`` and ``shard_file``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, suitable for ``numpy.frombuffer``.
    """
    folder = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            path = shard_path(folder, entry["shard"])
            arrow_fs, arrow_path = resolve_arrow_path(path)
            with arrow_fs.open_input_file(arrow_path) as file:
                reader = ShardReader(file)
                yield from (
                    _read_block(reader, block, entry["start"], path)
                    for block in reader.blocks()
                )

    manifest_df = read_manifest(spark, folder)
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary, shard_file string",
    )


def shard_path(folder: str, shard_id: int) -> str:
    """Return the file path of the given shard."""
    return f"{folder}/tokens-{shard_id:06d}.bin"


def _read_block(
    reader: ShardReader, doc_indices: range, shard_start: int, path: str
) -> pa.RecordBatch:
    starts = reader.starts[doc_indices.start : doc_indices.stop + 1]
    token_arrays = np.split(reader.ids(starts[0], starts[-1]), starts[1:-1] - starts[0])
    return pa.record_batch(
        {
            "doc_id": reader.doc_ids[doc_indices.start : doc_indices.stop],
            "start": shard_start + starts[:-1],
            "n_tokens": np.diff(starts),
            "ids": [token_ids.tobytes() for token_ids in token_arrays],
            "shard_file": pa.repeat(path, len(doc_indices)),
        }
    )
