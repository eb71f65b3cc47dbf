"""A Parquet table with atomic writes.

Spark's built-in overwrite deletes before it writes, and its append is not idempotent when a batch
is retried. Each write therefore goes to a new subdirectory, and a small commit file then lists
the subdirectories that make up the table:

    <table>/write_id=<id>/<partition column>=<value>/part-*.parquet
    <table>/_commits/<number>.json
"""

from __future__ import annotations

import json
import threading
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.errors import SetupError, WriteConflict
from farehouse.operators.frames import create_literal_table
from farehouse.operators.tasks import with_small_partitions
from farehouse.storage import files

_MAX_RETAINED_COMMITS = 3
_MAX_SIMILAR_DIRS = 8


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write. Batch numbers must increase for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class FileSet:
    """A set of a table's data directories, either committed or staged."""

    folders: list[str]
    schema: StructType | None

    def only(self, partitions: Iterable) -> FileSet:
        """Return the directories that belong to the given partitions."""
        values = set(map(str, partitions))
        return FileSet(
            [f for f in self.folders if _parse_partition_value(f) in values],
            self.schema,
        )

    def without(self, other: FileSet) -> FileSet:
        """Return the directories that are not in ``other``."""
        excluded = set(other.folders)
        return FileSet(
            [folder for folder in self.folders if folder not in excluded], self.schema
        )


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.progress.get(batch.writer, -1) >= batch.number


class Table:
    """A Parquet table backed by a commit log. Writer threads must share one instance.

    Args:
        schema: the read schema; columns missing from a write are read as null. Defaults to the
            schema of the latest write.
        partition_by: the partition column; values must be non-null dates, numbers or plain words.
        is_bulk: whether writes may be large and should be split into tasks that fit in memory.
        options: Parquet writer options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
        is_bulk: bool = False,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._is_bulk = is_bulk
        self._options = options or {}
        self._declared = StructType.fromDDL(schema) if schema else None
        self._lock = threading.RLock()
        self._superseded: list[str] = []

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._latest().number > 0

    def current(self, partitions: Iterable | None = None) -> FileSet:
        """Return the current snapshot, optionally limited to the given partitions."""
        commit = self._latest()
        written_schema = commit.schema and StructType.fromJson(commit.schema)
        snapshot = FileSet(commit.folders, self._declared or written_schema)
        return snapshot if partitions is None else snapshot.only(partitions)

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the full paths of the current data directories, readable by external tools."""
        return [f"{self.path}/{folder}" for folder in self.current(partitions).folders]

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted(set(map(_parse_partition_value, self._latest().folders)))

    def progress(self) -> dict[str, int]:
        """Return the last committed batch number for each writer."""
        return self._latest().progress

    def next_batch(self, writer: str) -> Batch:
        """Return the batch ID for a writer's next write."""
        return Batch(writer, self.progress().get(writer, 0) + 1)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return self._latest().holds(batch)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot. Passing ``partitions`` avoids listing other directories."""
        return self.read_files(self.current(partitions))

    def read_files(self, file_set: FileSet) -> DataFrame:
        """Read a file set, whether or not it is committed."""
        schema = file_set.schema
        if schema is None:
            raise SetupError(f"the table at {self.path} has not been built")
        if not file_set.folders:
            return create_literal_table(self.spark, [], schema)
        paths = [f"{self.path}/{folder}" for folder in file_set.folders]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def write_files(
        self, rows: DataFrame, rebalance: bool = True, merges: int = 0
    ) -> FileSet:
        """Stage rows as data files without committing them.

        Rebalancing produces few files per partition while still splitting a skewed partition
        across tasks. Disable it if ``rows`` is already suitably partitioned. ``merges`` is the
        compaction level, encoded in the directory name as one "m" per compaction.
        """
        if self.partition_by and rebalance:
            rows = rows.hint("rebalance", self.partition_by)
        if self._is_bulk:
            rows = with_small_partitions(rows)
        path = files.allocate_unique_path(self.path, f"write_id={'m' * merges}w")
        writer = rows.write.options(**self._options)
        writer.parquet(path, partitionBy=self.partition_by, compression="zstd")
        write_dir = path.rpartition("/")[2]
        folders = (
            self._partitions_of_write(write_dir) if self.partition_by else [write_dir]
        )
        if not folders:
            files.delete_if_owned(self.spark, path)
        return FileSet(folders, rows.schema)

    def discard(self, uncommitted: FileSet) -> None:
        """Delete directories that this run staged and will not commit."""
        for folder in uncommitted.folders:
            files.delete_if_owned(self.spark, f"{self.path}/{folder}")

    def commit(
        self,
        *added: FileSet,
        replacing: FileSet | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Atomically remove ``replacing``, add the new directories and record the batch.

        Concurrent appends made since ``replacing`` was read are preserved.
        """
        removed = set(replacing.folders if replacing else ())
        with self._lock:
            latest = self._latest()
            if latest.holds(batch):
                return
            if not removed.issubset(latest.folders):
                raise WriteConflict(
                    f"another job has replaced rows of {self.path} meanwhile"
                )
            retained = [folder for folder in latest.folders if folder not in removed]
            commit = _Commit(
                number=latest.number + 1,
                schema=added[0].schema.jsonValue() if added else latest.schema,
                folders=retained
                + [folder for file_set in added for folder in file_set.folders],
                progress=latest.progress
                | ({batch.writer: batch.number} if batch else {}),
            )
            payload = json.dumps(asdict(commit))
            files.write_text_atomically(
                self.spark, self._commit_path(commit.number), payload
            )
            self._superseded += [f"{self.path}/{folder}" for folder in removed]
            files.delete_if_owned(
                self.spark, self._commit_path(commit.number - _MAX_RETAINED_COMMITS)
            )

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if not self.exists():
            self.commit(FileSet([], schema))

    def append(
        self, rows: DataFrame, batch: Batch | None = None, rebalance: bool = True
    ) -> None:
        """Append rows unless the batch has already been committed."""
        if not self.holds(batch):
            self.commit(self.write_files(rows, rebalance), batch=batch)

    def replace(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads it back."""
        old_files = self.current()
        self.commit(self.write_files(rows, rebalance), replacing=old_files)
        return self.read()

    def replace_partitions(
        self, partitions: Collection, rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, which may be derived from this table."""
        old_files = self.current(partitions)
        added = [self.write_files(rows)] if partitions else []
        self.commit(*added, replacing=old_files, batch=batch)

    def merge_appends(self, above: int | None = None) -> None:
        """Compact a partition's directories when more than ``above`` share a compaction level.

        If run after every append, both the directory count per partition and the write
        amplification grow only logarithmically with the number of appends.
        """
        above = above or _MAX_SIMILAR_DIRS

        def get_group_key(folder: str) -> tuple[int, str]:
            write_dir, _, partition = folder.partition("/")
            return write_dir.count("m"), partition

        with self._lock:
            while True:
                snapshot = self.current()
                counts = Counter(map(get_group_key, snapshot.folders))
                eligible = [
                    f for f in snapshot.folders if counts[get_group_key(f)] > above
                ]
                if not eligible:
                    return
                level = min(map(get_group_key, eligible))[0]
                inputs = FileSet(
                    [f for f in eligible if get_group_key(f)[0] == level],
                    snapshot.schema,
                )
                df = self.read_files(inputs)
                df = df if self.partition_by else df.hint("rebalance")
                self.commit(self.write_files(df, merges=level + 1), replacing=inputs)

    def tidy(self) -> None:
        """Vacuum superseded files, then compact. Only safe without long-running readers."""
        self.sweep()
        self.merge_appends()

    def sweep(self) -> None:
        """Vacuum superseded directories written by this run, invalidating earlier DataFrames."""
        with self._lock:
            while self._superseded:
                files.delete_if_owned(self.spark, self._superseded.pop())

    def retired_folders(self) -> list[str]:
        """List unreferenced data directories, which are safe to delete while no job is running."""
        write_dirs = [
            name for name in files.list_folder(self.spark, self.path) if "=" in name
        ]
        on_disk = FileSet(
            [f for w in write_dirs for f in self._partitions_of_write(w) or [w]], None
        )
        unused = [
            f"{self.path}/{folder}"
            for folder in on_disk.without(self.current()).folders
        ]
        return [
            path
            for path in unused
            if set(files.list_folder(self.spark, path)) - {"_SUCCESS"}
        ]

    def _partitions_of_write(self, write_dir: str) -> list[str]:
        entries = files.list_folder(self.spark, f"{self.path}/{write_dir}")
        return [f"{write_dir}/{entry}" for entry in entries if "=" in entry]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _latest(self) -> _Commit:
        log_dir = f"{self.path}/_commits"
        with self._lock:
            names = [
                name
                for name in files.list_folder(self.spark, log_dir)
                if name.endswith(".json")
            ]
            if not names:
                return _Commit()
            return _Commit(
                **json.loads(files.read_text(self.spark, f"{log_dir}/{names[-1]}"))
            )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
