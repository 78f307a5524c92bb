"""Size estimates for choosing between small-data and large-data plans without triggering a Spark job."""

from pyspark.sql import DataFrame

SMALL_BYTES_SETTING = "spark.levyline.smallInputBytes"
_SMALL_BYTES = 8 << 20
_MUCH_LARGER_RATIO = 8
_BYTES_PER_FILING = 48
_MIN_BYTES_PER_TASK = 256 << 10
_MIN_BYTES_PER_SPLIT = 4 << 20
# Once joined and buffered for sorting, rows take about 20 times their Parquet size.
_BYTES_PER_SORT = 8 << 20
_UNKNOWN_BYTES = 1 << 60


def is_small(rows: DataFrame) -> bool:
    """Return whether every source in the plan is known to be below the small-input threshold."""
    return _get_largest_input_bytes(rows) < int(
        rows.sparkSession.conf.get(SMALL_BYTES_SETTING, str(_SMALL_BYTES))
    )


def is_much_larger(rows: DataFrame, other_rows: DataFrame) -> bool:
    """Return whether the largest source of ``rows`` is many times the size of that of ``other_rows``."""
    return _get_largest_input_bytes(
        rows
    ) > _MUCH_LARGER_RATIO * _get_largest_input_bytes(other_rows)


def estimate_filing_count(filings_df: DataFrame) -> int:
    """Estimate the row count of a materialized filings table to within a small factor, enough to size a sample."""
    return _get_largest_input_bytes(filings_df) // _BYTES_PER_FILING


def tasks_for(rows: DataFrame) -> int:
    """Return a task count that uses all cores and lets each task sort its share of the input in memory."""
    spark = rows.sparkSession
    input_bytes = _get_largest_input_bytes(rows)
    num_tasks = (
        input_bytes // _BYTES_PER_SORT
        if input_bytes < _UNKNOWN_BYTES
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def will_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= sql_conf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input, which Spark reads in one task, to parallelize expensive per-row work.

    Large inputs and streams already have many splits and are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = _get_largest_input_bytes(rows)
    num_tasks = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 2 and input_bytes < num_cores * _MIN_BYTES_PER_SPLIT
        else rows
    )


def _get_largest_input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the plan's largest source. Sources of unknown size report a very large value."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
