"""Partitioned Parquet tables with atomic commits.

Spark cannot update a Parquet folder that it is reading, nor update several partitions atomically. Each
commit is therefore written to a hidden staging folder and published by renaming it to the next version::

    table_version=0000000007/change_type=append/log_date=2024-01-05/part-....parquet
    table_version=0000000007/_snapshot.json

The snapshot lists the table's active partition folders, from this and earlier versions, and the last
committed micro-batch. A failed write leaves the table unchanged, and a replayed micro-batch is detected.
The file system must support atomic folder renames, as Spark's streaming checkpoints also require.
"""

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime
from enum import StrEnum
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, IntegerType, StructType

from tillhouse.storage.files import FileStore, escape_glob

VERSION_COLUMN = "table_version"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SNAPSHOT_FILE = "_snapshot.json"
_STAGING_PREFIX = "_staging_"

# A partition value as a string. None means the null partition, or the whole of an unpartitioned table.
Partition = str | None


class ChangeType(StrEnum):
    """The type of a commit: inserts only, inserts and updates, or file compaction with no data change."""

    APPEND = "append"
    REWRITE = "rewrite"
    COMPACT = "compact"


class MicroBatch(NamedTuple):
    """A micro-batch identifier: the stream ID, which is stable across restarts, and the batch number."""

    stream_id: str
    number: int


class PartitionFolder(NamedTuple):
    """The files that one version wrote to one partition."""

    path: str
    version: int
    partition: Partition
    file_count: int
    total_bytes: int


@dataclass(frozen=True)
class Snapshot:
    """Table metadata at one version. ``last_batch_partitions`` lists the partitions the last micro-batch wrote."""

    version: int
    schema: StructType
    partition_by: str | None
    folders: tuple[PartitionFolder, ...] = ()
    last_batch: MicroBatch | None = None
    last_batch_partitions: tuple[Partition, ...] = ()

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def folders_of(
        self, partitions: Collection[Partition] | None
    ) -> list[PartitionFolder]:
        """Return the folders of the given partitions, or all folders if ``partitions`` is None."""
        return [
            folder
            for folder in self.folders
            if partitions is None or folder.partition in partitions
        ]

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether ``batch`` is already committed. Raise for a different stream, which would duplicate all rows."""
        if batch is None or self.last_batch is None:
            return False
        if batch.stream_id != self.last_batch.stream_id:
            raise ValueError(
                f"The table is fed by stream {self.last_batch.stream_id}, not by {batch.stream_id}. "
                "Restore that stream's checkpoint or write to a new table."
            )
        return batch.number <= self.last_batch.number

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> Self:
        metadata = json.loads(text)
        return cls(
            version=metadata["version"],
            schema=StructType.fromJson(metadata["schema"]),
            partition_by=metadata["partition_by"],
            folders=tuple(PartitionFolder(*folder) for folder in metadata["folders"]),
            last_batch=(
                MicroBatch(*metadata["last_batch"]) if metadata["last_batch"] else None
            ),
            last_batch_partitions=tuple(metadata["last_batch_partitions"]),
        )


class Table:
    """A versioned Parquet table stored at ``path``. ``name`` is its catalog name once it is registered."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self._files = FileStore(spark, path)
        self._last_seen: Snapshot | None = None
        self._own_folders: set[PartitionFolder] = set()
        self.spark = spark
        self.path = self._files.root
        self.name = name

    def exists(self) -> bool:
        return self._files.last_name(f"{VERSION_COLUMN}=*") is not None

    def is_written(self) -> bool:
        """Return whether the table exists and has at least one commit, even an empty one."""
        return self.exists() and self.snapshot().version > 0

    def has_all_versions(self) -> bool:
        """Return whether no ``superseded`` folders have been deleted, so that a new stream sees every row."""
        return self._files.exists(_version_folder(0))

    def create_if_absent(
        self, schema: StructType, partition_by: str | None = None
    ) -> Self:
        """Create an empty table if none exists. ``partition_by`` must be a date or int column."""
        if partition_by and schema[partition_by].dataType not in (
            DateType(),
            IntegerType(),
        ):
            raise TypeError(
                f"Cannot partition by {partition_by}: it is neither a date nor an int"
            )
        if not self.exists():
            self._publish(
                _staging_folder(), Snapshot(0, schema.toNullable(), partition_by)
            )
        return self

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        latest_folder = self._files.last_name(f"{VERSION_COLUMN}=*")
        if latest_folder is None:
            raise FileNotFoundError(f"There is no table in {self.path}")
        if (
            self._last_seen is None
            or _version_folder(self._last_seen.version) != latest_folder
        ):
            self._last_seen = self._load(latest_folder)
        return self._last_seen

    def changed_at(self) -> datetime:
        """Return when the latest snapshot was written, which is just before it became visible to readers."""
        return self._files.modified_at(
            f"{_version_folder(self.snapshot().version)}/{_SNAPSHOT_FILE}"
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the latest version. If ``partitions`` is given, no other folders are listed or read."""
        snapshot = self.snapshot()
        return self.scan(snapshot, snapshot.folders_of(partitions))

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range from a date-partitioned table, without listing other partitions."""
        snapshot = self.snapshot()
        dated_folders = (folder for folder in snapshot.folders if folder.partition)
        return self.scan(
            snapshot,
            [
                f
                for f in dated_folders
                if start_date.isoformat() <= f.partition <= end_date.isoformat()
            ],
        )

    def scan(self, snapshot: Snapshot, folders: Iterable[PartitionFolder]) -> DataFrame:
        """Read the given partition folders of a snapshot."""
        paths = [f"{escape_glob(self.path)}/{folder.path}" for folder in folders]
        reader = self.spark.read.schema(_stored_schema(snapshot)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(snapshot.schema.names)

    def stream(self, with_rewrites: bool = False) -> DataFrame:
        """Read appended rows as a stream; ``with_rewrites`` also includes the rows of every rewritten partition.

        Compaction commits are always excluded.
        """
        snapshot = self.snapshot()
        change_types = (
            f"{{{ChangeType.APPEND},{ChangeType.REWRITE}}}"
            if with_rewrites
            else ChangeType.APPEND
        )
        pattern = (
            f"{escape_glob(self.path)}/{VERSION_COLUMN}=*/change_type={change_types}"
        )
        reader = self.spark.readStream.schema(_stored_schema(snapshot)).option(
            "basePath", self.path
        )
        return reader.parquet(pattern).select(snapshot.schema.names)

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append ``rows``, skipping the write if ``batch`` is already committed."""
        base_snapshot = self.snapshot()
        if not base_snapshot.holds(batch):
            self.commit(base_snapshot, ChangeType.APPEND, rows, batch=batch)

    def overwrite(
        self, rows: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``rows``."""
        base_snapshot = self.snapshot()
        self.commit(
            base_snapshot,
            ChangeType.REWRITE,
            rows,
            replaces=base_snapshot.folders_of(partitions),
        )

    def commit(
        self,
        base_snapshot: Snapshot,
        change_type: ChangeType,
        rows: DataFrame,
        *,
        replaces: Iterable[PartitionFolder] = (),
        batch: MicroBatch | None = None,
        rebalance: bool = True,
    ) -> None:
        """Commit the version after ``base_snapshot``, replacing the folders in ``replaces`` with ``rows``.

        Rebalancing writes a small partition as one file and splits a large one across tasks. If another writer
        has committed since ``base_snapshot``, ``FileExistsError`` is raised and the table is left unchanged.
        """
        staging_dir = _staging_folder()
        version = base_snapshot.version + 1
        rows = self._conform(rows, base_snapshot.schema)
        if rebalance and base_snapshot.partition_by:
            rows = rows.hint("rebalance", base_snapshot.partition_by)
        rows.write.partitionBy(base_snapshot.partition_columns).parquet(
            f"{self.path}/{staging_dir}/change_type={change_type}"
        )

        replaced_folders = set(replaces)
        retained_folders = [
            folder for folder in base_snapshot.folders if folder not in replaced_folders
        ]
        new_folders = self._written_folders(
            staging_dir, version, change_type, base_snapshot.partition_by
        )
        snapshot = replace(
            base_snapshot, version=version, folders=(*retained_folders, *new_folders)
        )
        if batch:
            partitions = tuple(folder.partition for folder in new_folders)
            snapshot = replace(
                snapshot, last_batch=batch, last_batch_partitions=partitions
            )
        self._publish(staging_dir, snapshot)
        self._own_folders.update(new_folders)

    def discard_own_superseded(self) -> None:
        """Delete folders that the latest snapshot no longer references, but only those written by this instance."""
        for folder in self._own_folders.difference(self.snapshot().folders):
            self._files.remove(folder.path)
            self._own_folders.remove(folder)

    def superseded(self, before: datetime) -> list[str]:
        """List paths that have been unreferenced since ``before``, for external storage tools to expire.

        The library does not delete them, since active readers may still need them. Choose a cutoff before the
        longest-running read started, and before any inactive stream that reads this table was stopped.
        """
        files = self._files
        paths = [
            name
            for name in files.names(f"{_STAGING_PREFIX}*")
            if files.modified_at(name) < before
        ]
        versions = files.names(f"{VERSION_COLUMN}=*")
        old_versions = list(
            takewhile(
                lambda name: files.modified_at(f"{name}/{_SNAPSHOT_FILE}") < before,
                versions,
            )
        )
        if old_versions:
            cutoff_snapshot = self._load(old_versions.pop())
            active_paths = {folder.path for folder in cutoff_snapshot.folders}
            data_folders = {
                path.partition("/")[0]: path.rpartition("/")[0] for path in active_paths
            }
            for version in old_versions:
                if version not in data_folders:
                    paths.append(version)
                elif cutoff_snapshot.partition_by:
                    partition_names = files.names(
                        f"{data_folders[version]}/{cutoff_snapshot.partition_by}=*"
                    )
                    paths += sorted(
                        {f"{data_folders[version]}/{name}" for name in partition_names}
                        - active_paths
                    )
        return [f"{self.path}/{path}" for path in paths]

    def _load(self, version_folder: str) -> Snapshot:
        return Snapshot.from_json(
            self._files.read_text(f"{version_folder}/{_SNAPSHOT_FILE}")
        )

    def _conform(self, rows: DataFrame, schema: StructType) -> DataFrame:
        """Validate the schema and bind ``rows`` to this table's session via a union with an empty DataFrame.

        A stateful stream's session disables adaptive query execution, which rebalancing requires.
        """
        expected_types = {field.name: field.dataType.simpleString() for field in schema}
        if dict(rows.dtypes) != expected_types:
            raise TypeError(
                f"{self.name} has the columns {expected_types}, not {dict(rows.dtypes)}"
            )
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in expected_types.items()
        )
        return self.spark.sql(f"SELECT {null_columns} LIMIT 0").unionByName(rows)

    def _written_folders(
        self,
        staging_dir: str,
        version: int,
        change_type: ChangeType,
        partition_by: str | None,
    ) -> list[PartitionFolder]:
        data_dir = f"change_type={change_type}"
        if partition_by is None:
            file_count = len(self._files.names(f"{staging_dir}/{data_dir}/*.parquet"))
            total_bytes = self._files.usage(f"{staging_dir}/{data_dir}")[1]
            return [
                PartitionFolder(
                    f"{_version_folder(version)}/{data_dir}",
                    version,
                    None,
                    file_count,
                    total_bytes,
                )
            ]
        return [
            PartitionFolder(
                f"{_version_folder(version)}/{data_dir}/{name}",
                version,
                parse_partition(name),
                *self._files.usage(f"{staging_dir}/{data_dir}/{name}"),
            )
            for name in self._files.names(f"{staging_dir}/{data_dir}/{partition_by}=*")
        ]

    def _publish(self, staging_dir: str, snapshot: Snapshot) -> None:
        self._files.write_text(f"{staging_dir}/{_SNAPSHOT_FILE}", snapshot.to_json())
        self._files.rename(staging_dir, _version_folder(snapshot.version))
        self._last_seen = snapshot


def parse_partition(folder_name: str) -> Partition:
    """Parse the partition value from a ``column=value`` folder name."""
    value = folder_name.partition("=")[2]
    return None if value == _NULL_PARTITION else value


def collect_partitions(rows: DataFrame, partition_by: str | None) -> set[Partition]:
    """Collect the distinct partition values in ``rows``: one per day or bucket, regardless of row count."""
    if partition_by is None:
        return {None}
    return {
        row[0]
        for row in rows.select(partition_by)
        .distinct()
        .select(col(partition_by).cast("string"))
        .collect()
    }


def _stored_schema(snapshot: Snapshot) -> StructType:
    """Return the storage schema: data columns followed by the partition columns encoded in the path."""
    data_fields = [
        field for field in snapshot.schema if field.name != snapshot.partition_by
    ]
    schema = (
        StructType(data_fields).add(VERSION_COLUMN, "long").add("change_type", "string")
    )
    return (
        schema.add(snapshot.schema[snapshot.partition_by])
        if snapshot.partition_by
        else schema
    )


def _version_folder(version: int) -> str:
    return f"{VERSION_COLUMN}={version:010d}"


def _staging_folder() -> str:
    return f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
