"""Idempotent micro-batch sinks that give exactly-once results even if Spark replays a batch."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from levyline.runs import BATCH_PREFIX, Run
from levyline.session import STREAM_STATE_SETTINGS
from levyline.sources import scratch
from levyline.sources.store import Transaction, Store


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless the session configures another.

    The number of state partitions is fixed for the lifetime of a query, so it defaults to the core count
    only in local mode, which cannot scale out.
    """
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)} if is_local else {}
    )
    missing_conf = {
        name: value
        for name, value in (STREAM_STATE_SETTINGS | shuffle_conf).items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_conf.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name in missing_conf:
            spark.conf.unset(name)


def foreach_batch(
    stream_df: DataFrame, folder: str, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch's new or updated rows and its label, checkpointing under ``folder``.

    A replayed batch has the same label. The label includes the query id, which is stored in the checkpoint,
    so batches from a query with a new checkpoint are not mistaken for earlier ones.
    """

    @scratch.scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{BATCH_PREFIX}{query_id[:8]}_{batch_id:08d}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/_progress")


def foreach_run(
    stream_df: DataFrame, folder: str, handler: Callable[[DataFrame, Run], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ``Run``. A replayed batch gets the same run id and timestamp."""

    def process_run(batch_df: DataFrame, label: str) -> None:
        first_row = batch_df.select("_triggered").first()
        run = Run.at_micros(first_row[0]) if first_row else Run.now()
        handler(batch_df.drop("_triggered"), replace(run, id=label))

    # In a streaming query, now() returns the trigger timestamp, which is stored in the checkpoint.
    return foreach_batch(
        stream_df.selectExpr("*", "unix_micros(now()) AS _triggered"),
        folder,
        process_run,
    )


def foreach_change(
    stream_df: DataFrame,
    folder: str,
    apply_updates: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Write each batch's updated rows under ``changes`` and apply them exactly once to the store in ``folder``."""

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        # Write first so that the batch is consumed exactly once, which is what commits the streaming state.
        updates_df = write_batch(batch_df, f"{folder}/changes", label)
        store = Store(batch_df.sparkSession, folder)
        if not store.is_committed(label):
            txn = store.begin(label)
            apply_updates(updates_df, txn)
            txn.commit()

    return foreach_batch(stream_df, folder, commit_batch)


def write_batch(
    batch_df: DataFrame, folder: str, label: str, *partition_by: str
) -> DataFrame:
    """Append one batch to a dataset and read it back. A replay overwrites the previous attempt."""
    batch_df.write.parquet(
        f"{folder}/batch={label}", "overwrite", list(partition_by) or None
    )
    return batch_df.sparkSession.read.schema(batch_df.schema).parquet(
        f"{folder}/batch={label}"
    )


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows that ``write_batch`` has appended to a dataset."""
    return spark.read.parquet(folder).drop("batch")
