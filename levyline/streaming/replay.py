"""Replay a stored table through a streaming job, for backfills or deployment dry runs."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from levyline.operators.windows import previous_value, with_window
from levyline.sources import filesystem
from levyline.sources.scratch import materialize
from levyline.sources.sizes import repartition_if_small
from levyline.sources.tables import create_compressed_writer
from levyline.streaming.batches import start

DEFAULT_NUM_DELIVERIES = 3


def scattered(id_column: str, num_deliveries: int = DEFAULT_NUM_DELIVERIES) -> Column:
    """Assign rows to deliveries by hash to simulate late, out-of-order data."""
    return F.expr(f"pmod(xxhash64({id_column}), {num_deliveries})")


def assign_ordered_deliveries(
    df: DataFrame, id_column: str, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> Column:
    """Assign rows to ordered deliveries of similar size, using approximate quantiles of a numeric column."""
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    bounds = df.approxQuantile(id_column, probabilities, 0.01) if probabilities else []
    return sum(((F.col(id_column) > bound).cast("int") for bound in bounds), F.lit(0))


def split_into_unique_name_batches(files: DataFrame) -> Iterator[DataFrame]:
    """Split delivered files into consecutive batches with unique file names, at least two where possible."""
    ids_df = files.select("delivery_id", "file_name")
    lagged_df = materialize(
        with_window(
            ids_df,
            ["file_name"],
            ["delivery_id"],
            earlier=previous_value("delivery_id"),
        )
    )
    start_id, median_id = lagged_df.selectExpr(
        "min(delivery_id)", "percentile_approx(delivery_id, 0.5)"
    ).first()
    while start_id is not None:
        remaining_df = lagged_df.filter(f"delivery_id > {start_id}")
        end_id = remaining_df.selectExpr(
            f"min(delivery_id) FILTER (WHERE earlier >= {start_id})"
        ).first()[0]
        if end_id is None and median_id is not None:
            end_id = remaining_df.selectExpr(
                f"min(delivery_id) FILTER (WHERE delivery_id > {median_id})"
            ).first()[0]
        yield files.filter(
            f"delivery_id >= {start_id}"
            + ("" if end_id is None else f" AND delivery_id < {end_id}")
        )
        start_id, median_id = end_id, None


def replay(
    df: DataFrame,
    delivery_col: Column,
    folder: str,
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay a DataFrame through a file stream source, one ``delivery_col`` partition at a time.

    The job runs once per delivery with an ``availableNow`` trigger, so every batch after the
    first resumes from the checkpoint, as it would under a scheduler.
    """
    spark = df.sparkSession
    staging_dir = f"{folder}/waiting"
    source_dir = f"{folder}/arrived"
    create_compressed_writer(
        repartition_if_small(df).withColumn("part", delivery_col)
    ).partitionBy("part").parquet(staging_dir)
    partitions = filesystem.list_children(spark, staging_dir, "part=*")
    if not partitions:
        # Run one batch even for empty input, so that the job creates its outputs.
        partitions = ["part=0"]
        df.write.parquet(f"{staging_dir}/part=0")
    filesystem.make_folder(spark, source_dir)
    for delivery_no in sorted(int(name.removeprefix("part=")) for name in partitions):
        filesystem.rename(
            spark, f"{staging_dir}/part={delivery_no}", f"{source_dir}/{delivery_no}"
        )
        stream_df = spark.readStream.schema(df.schema).parquet(f"{source_dir}/*")
        start(spark, job(stream_df).trigger(availableNow=True)).awaitTermination()
