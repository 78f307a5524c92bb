"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder in place loses data if the job fails or is reading from it. Each
transaction therefore writes new folders and publishes them by creating one small commit file that lists
the folders of every table. Readers use the latest commit. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from levyline.sources import filesystem
from levyline.sources.tables import empty_table

# Placeholder partition name for unpartitioned tables.
UNPARTITIONED = "all"


@dataclass
class Snapshot:
    """A store's tables as of one commit, with the writer's commit metadata in ``notes``."""

    spark: SparkSession
    number: int
    tables: dict[str, dict]
    notes: dict[str, dict]

    def read(
        self,
        name: str,
        fallback_schema: str | StructType | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table or the given ``partitions``. A missing table reads as empty if ``fallback_schema`` is set."""
        if name not in self.tables:
            if fallback_schema is None:
                raise KeyError(f"No table {name} has been published")
            return empty_table(self.spark, fallback_schema)
        folders = [
            path
            for part, path in self.folders(name).items()
            if partitions is None or part in partitions
        ]
        if not folders:
            return empty_table(self.spark, self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(
            *map(filesystem.literal, folders)
        )

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self.tables[name]["schema"])

    def folders(self, name: str) -> dict[str, str]:
        """Return a table's partition-to-folder mapping, which is empty if the table does not exist."""
        return self.tables[name]["folders"] if name in self.tables else {}


@dataclass
class Transaction(Snapshot):
    """Staged table versions that are visible only to this transaction until ``commit``."""

    store: Store
    label: str

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a whole table and read it back."""
        df.write.mode("overwrite").parquet(self.new_folder(name))
        self.point(name, df.schema, {UNPARTITIONED: self.new_folder(name)})
        return self.read(name)

    def attach(self, name: str) -> str:
        """Register a non-table artifact, such as a model, in this transaction and return its output folder."""
        self.point(name, StructType(), {UNPARTITIONED: self.new_folder(name)})
        return self.new_folder(name)

    def new_folder(self, name: str) -> str:
        """Return a table's output folder, which can be written only once per transaction."""
        return f"{self.store.versions_folder(name)}/{self._name}"

    def point(self, name: str, schema: StructType, folders: Mapping[str, str]) -> None:
        """Set a table's schema and partition folders in the transaction metadata."""
        self.tables[name] = {"schema": schema.jsonValue(), "folders": dict(folders)}

    def discard(self, *names: str) -> None:
        """Drop tables from this transaction so they can be rebuilt. Committed versions are unaffected."""
        for name in names:
            self.tables.pop(name, None)

    def commit(self) -> None:
        """Atomically publish all staged writes."""
        if self.store.snapshot().number + 1 != self.number:
            raise RuntimeError(f"Another writer has changed {self.store.root}")
        manifest = json.dumps({"tables": self.tables, "notes": self.notes})
        filesystem.create_text_atomically(
            self.spark, f"{self.store.log}/{self._name}.json", manifest
        )

    @property
    def _name(self) -> str:
        return f"{self.number:08d}-{self.label}"


@dataclass(frozen=True)
class Store:
    """Versioned tables under ``root``. ``homes`` overrides the parent folder for individual tables."""

    spark: SparkSession
    root: str
    homes: Mapping[str, str] = field(default_factory=dict)

    @property
    def log(self) -> str:
        """The commit log folder."""
        return f"{self.root}/_commits"

    def versions_folder(self, name: str) -> str:
        """Return the folder that holds all versions of a table."""
        return filesystem.qualify_path(
            self.spark, f"{self.homes.get(name, self.root)}/{name}"
        )

    def labels(self) -> list[str]:
        """Return the labels of all committed transactions, oldest first."""
        commit_files = filesystem.list_children(self.spark, self.log, _commit_pattern())
        return [
            commit_file.removesuffix(".json").partition("-")[2]
            for commit_file in commit_files
        ]

    def is_committed(self, label: str) -> bool:
        """Return whether a transaction with this label has been committed."""
        return (
            filesystem.get_last_child(self.spark, self.log, _commit_pattern(label))
            is not None
        )

    def snapshot(self, label: str | None = None) -> Snapshot:
        """Return the current snapshot, or the snapshot as of the latest commit with ``label``."""
        commit_file = filesystem.get_last_child(
            self.spark, self.log, _commit_pattern(label)
        )
        if commit_file is None:
            if label is not None:
                raise KeyError(f"No change {label} has been committed")
            return Snapshot(self.spark, 0, {}, {})
        manifest = json.loads(
            filesystem.read_text(self.spark, f"{self.log}/{commit_file}")
        )
        return Snapshot(self.spark, int(commit_file.partition("-")[0]), **manifest)

    def has(self, name: str) -> bool:
        """Return whether a table exists in the current snapshot."""
        return name in self.snapshot().tables

    def read(
        self, name: str, fallback_schema: str | StructType | None = None
    ) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name, fallback_schema)

    def attachment(self, name: str) -> str:
        """Return the folder of the latest committed version of an attached artifact."""
        return self.snapshot().folders(name)[UNPARTITIONED]

    def begin(self, label: str) -> Transaction:
        """Begin a transaction. Retrying an uncommitted transaction reuses its folders."""
        snapshot = self.snapshot()
        return Transaction(
            self.spark, snapshot.number + 1, snapshot.tables, {}, self, label
        )

    def publish(self, name: str, df: DataFrame, label: str = "refresh") -> DataFrame:
        """Overwrite one table in its own transaction and read it back."""
        txn = self.begin(label)
        written_df = txn.write(name, df)
        txn.commit()
        return written_df


def _commit_pattern(label: str | None = None) -> str:
    """Build a glob for commit files (``<eight digits>-<label>.json``), matching any label by default."""
    return f"????????-{'*' if label is None else filesystem.literal(label)}.json"
