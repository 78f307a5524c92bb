"""Parquet tables hash-partitioned by key, so that a transaction rewrites only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.operators.lanes import bucket_sql
from levyline.operators.skew import absent_from, present_in
from levyline.sources import filesystem
from levyline.sources.sizes import is_small
from levyline.sources.store import UNPARTITIONED, Transaction, Snapshot
from levyline.sources.tables import create_compressed_writer, empty_table

DEFAULT_BUCKETS = 8
DEFAULT_PARTITION_BYTES = 1 << 30
PARTITION = "part"
# Clamp years to this range so that mistyped values cannot create an unbounded number of partitions.
_FIRST_YEAR, _LAST_YEAR = 2000, 2100
# Commits and views list every partition, so cap the bucket count and let partitions grow instead.
_MAX_BUCKETS = 4096
_MEASURED_BUCKETS = 3


@dataclass(frozen=True)
class PartitionedTable:
    """A table within a transaction, bucketed by ``key`` and optionally partitioned by assessment year.

    Reads return ``initial`` until the table exists in the store. Partition names such as ``2023_5of8`` include
    the bucket count, so a layout mismatch can be detected and the next transaction repartitions the whole table.
    """

    change: Transaction
    name: str
    key: Sequence[str]
    initial: DataFrame
    buckets: int = DEFAULT_BUCKETS
    by_year: bool = False

    @property
    def stored(self) -> set[str]:
        """The names of the table's existing partitions."""
        return set(self.change.folders(self.name))

    @property
    def is_laid_out(self) -> bool:
        """Whether the stored bucket count matches ``buckets``. If not, the table is read and overwritten in full."""
        return bool(self.stored) and all(
            part.endswith(f"of{self.buckets}") for part in self.stored
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if not self.stored:
            return self.initial
        return self.change.read(
            self.name, partitions=partitions if self.is_laid_out else None
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the target partitions for the rows in ``df``."""
        return set(df.agg(F.collect_set(self._partition())).first()[0])

    def holding(
        self, df: DataFrame, join_keys: Sequence[str], candidates: Collection[str]
    ) -> set[str]:
        """Return the partitions with a row matching ``df`` on ``join_keys``, scanning only ``candidates``."""
        if not candidates:
            return set()
        existing_keys_df = (
            self.read(candidates).select("_metadata.file_path", *join_keys).distinct()
        )
        matched_df = existing_keys_df.join(
            df.select(*join_keys).distinct(), [*join_keys], "left_semi"
        )
        partition = F.regexp_extract("file_path", f"/{PARTITION}=([^/]*)/[^/]*$", 1)
        return set(matched_df.agg(F.collect_set(partition)).first()[0])

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the target partitions for ``df``, plus any that contain the same keys under another year."""
        if not self.is_laid_out:
            return self.stored
        targets = self.partitions_of(df)
        buckets = set(map(_parse_bucket, targets))
        return targets | self.holding(
            df,
            self.key,
            [part for part in self.stored - targets if _parse_bucket(part) in buckets],
        )

    def replace(
        self, partitions: Collection[str], df: DataFrame, in_lanes: bool = False
    ) -> set[str]:
        """Overwrite ``partitions`` with ``df`` and return the partitions written. Call at most once per transaction.

        Set ``in_lanes`` if ``repartition_by_shard`` has already distributed ``df`` by this table's buckets.
        This skips the shuffle, unless the input is small.
        """
        folder = self.change.new_folder(self.name)
        spark = self.change.spark
        partitioned_df = df.withColumn(PARTITION, self._partition())
        if is_small(df):
            partitioned_df = partitioned_df.repartition(
                spark.sparkContext.defaultParallelism, PARTITION
            )
        elif not in_lanes:
            # Rebalancing splits a large partition across tasks, even if the skew comes from a single hot key.
            partitioned_df = partitioned_df.hint("rebalance", PARTITION)
        create_compressed_writer(partitioned_df).parquet(folder, "overwrite", PARTITION)

        written = list_partition_folders(spark, folder)
        existing = self.change.folders(self.name) if self.is_laid_out else {}
        retained = {
            part: path for part, path in existing.items() if part not in partitions
        }
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"Rows for {self.name} belong in partitions that were not to be replaced: {conflicts}"
            )
        if retained or written:
            self.change.point(self.name, df.schema, retained | written)
        else:
            # Plain Parquet readers need at least one file to infer the schema.
            self.change.write(self.name, empty_table(spark, df.schema))
        return set(written)

    def write(self, df: DataFrame, in_lanes: bool = False) -> set[str]:
        """Overwrite all partitions."""
        return self.replace(self.stored, df, in_lanes)

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Apply ``merge_fn`` to the rows matching a materialized batch's keys, and replace them with the result."""
        affected_partitions = self.touched_by(batch_df)
        existing_df = self.read(affected_partitions)
        merged_df = merge_fn(present_in(existing_df, batch_df, self.key))
        return self.replace(
            affected_partitions,
            merged_df.unionByName(absent_from(existing_df, batch_df, self.key)),
        )

    def upsert(self, df: DataFrame) -> set[str]:
        """Upsert a materialized DataFrame, replacing all existing rows with matching keys."""
        return self.merge(df, lambda _: df)

    def _partition(self) -> Column:
        year_prefix = (
            f"least(greatest(assessment_year, {_FIRST_YEAR}), {_LAST_YEAR}), '_', "
            if self.by_year
            else ""
        )
        return F.expr(
            f"concat({year_prefix}{bucket_sql(self.key, self.buckets)}, 'of{self.buckets}')"
        )


def choose_bucket_count(
    snapshot: Snapshot,
    name: str,
    min_buckets: int = DEFAULT_BUCKETS,
    partition_bytes: int = DEFAULT_PARTITION_BYTES,
) -> int:
    """Choose a bucket count that keeps a typical partition within ``partition_bytes``.

    The current count is retained while a typical partition fits and is over an eighth full. Otherwise
    ``min_buckets`` is doubled until it is at most half full, so that full rewrites stay rare. The smallest of a few
    sampled buckets is treated as typical, since adding buckets would not split a hot key.
    """
    folders = {
        part: folder
        for part, folder in snapshot.folders(name).items()
        if part != UNPARTITIONED
    }
    if not folders:
        return min_buckets
    sampled_buckets = sorted(set(map(_parse_bucket, folders)))[:_MEASURED_BUCKETS]
    typical_bytes = min(
        max(
            filesystem.get_folder_size(snapshot.spark, folders[part])
            for part in folders
            if _parse_bucket(part) == bucket
        )
        for bucket in sampled_buckets
    )
    current_buckets = int(sampled_buckets[0].partition("of")[2])
    new_buckets = min_buckets
    required_buckets = current_buckets * typical_bytes / partition_bytes
    while new_buckets < 2 * required_buckets and 2 * new_buckets <= _MAX_BUCKETS:
        new_buckets *= 2
    return (
        current_buckets
        if max(min_buckets, required_buckets) <= current_buckets < 8 * required_buckets
        else new_buckets
    )


def list_partition_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the name of each partition under ``folder`` to its path."""
    names = filesystem.list_children(spark, folder, f"{PARTITION}=*")
    return {name.partition("=")[2]: f"{folder}/{name}" for name in names}


def _parse_bucket(partition: str) -> str:
    return partition.rpartition("_")[2]
