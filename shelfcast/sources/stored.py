"""Parquet tables that jobs update in place, safely across failures and reruns.

Spark cannot merge into plain Parquet, and overwriting a folder that is also being read loses data
if the job fails partway. Every change is therefore written to a new folder and then *committed* by
a small versioned file. Uncommitted changes are invisible to readers, and a stream that uses its
batch id as the version can detect replayed batches. Only one job may write at a time.

A table instance deletes the folders it wrote itself once two later commits have superseded them.
It never deletes folders written by an earlier run; ``unused_folders`` lists those.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    max_by,
    pmod,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from shelfcast.sources.folders import ManagedFolder, SharedPath

# A keyed table is compacted into a full snapshot after this many changes to keep reads cheap.
CHANGES_PER_SNAPSHOT = 10
# Number of hash buckets for a keyed table's keys. Each file holds only a few buckets.
KEY_BUCKETS = 4096


class CommitLog:
    """A folder's log of versioned commit files, each holding a small JSON metadata record."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self.log = SharedPath(spark, f"{path}/commits")

    def numbers(self) -> list[int]:
        file_names = self.log.listing() if self.log.exists() else []
        return sorted(int(name.removesuffix(".json")) for name in file_names)

    def has(self, version: int) -> bool:
        return (self.log / f"{version}.json").exists()

    def note(self, version: int) -> dict:
        return json.loads((self.log / f"{version}.json").read_text())

    def latest(self, before: int | None = None) -> dict | None:
        """Return the latest commit's metadata, optionally limited to versions below ``before``."""
        if before is not None and self.has(before - 1):
            return self.note(before - 1)
        versions = [
            version for version in self.numbers() if before is None or version < before
        ]
        return self.note(versions[-1]) if versions else None

    def as_table(self, schema: str) -> DataFrame:
        """Read the commit metadata with the given ``schema``, one row per commit."""
        return self.spark.read.schema(schema).json(
            [self.log.location] if self.log.exists() else []
        )

    def once(self, task: Callable[[], dict]) -> dict:
        """Run ``task`` unless an earlier run completed it, and return its committed result."""
        if not self.has(0):
            self.add(task(), 0)
        return self.note(0)

    def add(self, metadata: dict, version: int | None = None) -> None:
        """Commit ``metadata`` as ``version``, which defaults to the next version."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        self.log.create_text(f"{version}.json", json.dumps(metadata))


@contextmanager
def resumable_run(spark: SparkSession, log_path: str, arguments: dict) -> Iterator[str]:
    """Yield the last run's work folder if it had the same ``arguments`` and did not finish.

    Otherwise yield a new folder, which is discarded once this run has finished.
    """
    run_log = CommitLog(spark, log_path)
    new_folder = None
    run = run_log.latest()
    if run is None or run["finished"] or run["arguments"] != arguments:
        new_folder = ManagedFolder(spark, "run")
        run = {
            "arguments": arguments,
            "work_dir": new_folder.location,
            "finished": False,
        }
        run_log.add(run)
    yield run["work_dir"]
    run_log.add(run | {"finished": True})
    if new_folder:
        new_folder.discard_on_exit()


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys``.

    Each key column's min/max range is pushed down to the scan, as are the keys' buckets if ``df``
    has a ``_bucket`` column. Lookups of recent ids, or of only a few keys, skip most of the table.
    """
    keys = keys.distinct()
    range_exprs = [array(F.min(name), F.max(name)) for name in keys.columns]
    buckets, *bounds = keys.agg(
        collect_set(_hash_bucket(keys.columns)), *range_exprs
    ).first()
    for name, (low, high) in zip(keys.columns, bounds, strict=True):
        df = df.filter(col(name).between(lit(low), lit(high)))
    if "_bucket" in df.columns and buckets:
        df = df.filter(f"_bucket IN ({', '.join(map(str, buckets))})")
    return df.join(keys, keys.columns, "semi")


def _hash_bucket(key: list[str]) -> Column:
    """Return the key's bucket, hashing it as strings so that integer width does not matter."""
    return pmod(F.hash(*(col(name).cast("string") for name in key)), lit(KEY_BUCKETS))


class StoredTable(ABC):
    """Base class for tables whose Parquet folders are tracked by a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self.commits = CommitLog(spark, path)
        self._data = SharedPath(spark, f"{path}/data")
        self._written: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        return bool(self.commits.numbers())

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, safe to delete while no job uses the table."""
        used = {folder.split("/")[0] for folder in self._used_folders()}
        return [
            (self._data / name).location
            for name in self._data.listing()
            if name not in used
        ]

    @abstractmethod
    def _used_folders(self) -> list[str]:
        """Return the folders, relative to ``data``, that hold the current rows."""

    def _current(self) -> dict:
        if (commit := self.commits.latest()) is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return commit

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        folder = ManagedFolder(self.spark, "rows", self._data.location)
        folder.fill(rows, *partition_by)
        self._written[folder.name] = folder
        return folder.name

    def _discard_written(self, retained_folders: list[str]) -> None:
        for name in self._written.keys() - {
            folder.split("/")[0] for folder in retained_folders
        }:
            self._written.pop(name).discard()

    def _scan(self, commit: dict, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        paths = [f"{self._data.location}/{folder}" for folder in folders]
        return reader.parquet(*paths, recursiveFileLookup=True)


class AppendTable(StoredTable):
    """An append-only table with one commit per batch."""

    def append(
        self, rows: DataFrame, batch_id: int, partition_expr: Column | None = None
    ) -> None:
        """Append ``rows`` under ``batch_id``, unless that batch is already committed.

        If ``partition_expr`` is given, the output is partitioned by it for use with ``read_part``.
        """
        if not self.commits.has(batch_id):
            cols = [] if partition_expr is None else ["part"]
            folder = self._write(
                rows.withColumns(dict.fromkeys(cols, partition_expr)), *cols
            )
            self.commits.add(
                {"schema": rows.schema.jsonValue(), "folder": folder}, batch_id
            )

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given batches."""
        commit = self.commits.note(batch_ids[-1]) if batch_ids else self._current()
        return self._scan(commit, self._used_folders(batch_ids))

    def read_part(self, partition: int, batch_ids: list[int]) -> DataFrame:
        """Read one partition of the given batches without opening any other files."""
        folders = [
            f"{folder}/part={partition}" for folder in self._used_folders(batch_ids)
        ]
        existing_folders = [
            folder for folder in folders if (self._data / folder).exists()
        ]
        return self._scan(self.commits.note(batch_ids[-1]), existing_folders)

    def _used_folders(self, batch_ids: list[int] | None = None) -> list[str]:
        if batch_ids is None:
            return [
                row.folder for row in self.commits.as_table("folder string").collect()
            ]
        return [self.commits.note(batch_id)["folder"] for batch_id in batch_ids]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Each upsert adds a ``_layer``. Reads return each key's latest row, unless ``_live`` is false.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        super().__init__(spark, path)
        self.key = key

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Insert or replace ``rows`` and delete the other keys listed in ``deleted``.

        This is a no-op if ``batch_id`` is already committed.
        """
        if batch_id is not None and self.commits.has(batch_id):
            return
        previous_commit = self.commits.latest(batch_id)
        folders = previous_folders = (
            previous_commit["folders"] if previous_commit else []
        )
        changes = rows.withColumn("_live", lit(True))
        if deleted is not None:
            tombstones = deleted.select(*self.key, lit(False).alias("_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if len(folders) > CHANGES_PER_SNAPSHOT:
            unchanged = self._rows(previous_commit).join(changes, self.key, "anti")
            changes = rows.unionByName(unchanged).withColumn("_live", lit(True))
            folders = []
        layout_cols = {"_layer": lit(len(folders)), "_bucket": _hash_bucket(self.key)}
        layer = changes.withColumns(layout_cols).hint("rebalance", "_bucket")
        new_folder = self._write(layer.sortWithinPartitions("_bucket"))
        commit = {"schema": layer.schema.jsonValue(), "folders": [*folders, new_folder]}
        self.commits.add(commit, batch_id)
        # Retain the previous commit's folders, since a replay of this batch reads from them.
        self._discard_written([*previous_folders, new_folder])

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._rows(self._current())

    def read_before(
        self, batch_id: int, keys: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the snapshot preceding ``batch_id``, even on replay, optionally only for ``keys``.

        Return None if no earlier batch has been committed.
        """
        commit = self.commits.latest(batch_id)
        return self._rows(commit, keys) if commit else None

    def _used_folders(self) -> list[str]:
        return self._current()["folders"]

    def _rows(self, commit: dict, keys: DataFrame | None = None) -> DataFrame:
        df = stored_df = self._scan(commit, commit["folders"])
        if keys is not None:
            df = filter_by_keys(df, keys.select(self.key))
        if len(commit["folders"]) > 1:
            value_cols = [name for name in df.columns if name not in self.key]
            latest_row = max_by(struct(*value_cols), "_layer").alias("newest")
            df = df.groupBy(self.key).agg(latest_row).select(*self.key, "newest.*")
        return (
            df.filter("_live")
            .select(stored_df.columns)
            .drop("_live", "_layer", "_bucket")
        )


class MonthlyTable(StoredTable):
    """A table partitioned by month, where an update rewrites only the changed partitions."""

    def replace_months(self, rows: DataFrame, months: list[str]) -> None:
        """Overwrite ``months``, and any other month present in ``rows``, with ``rows``."""
        old_paths = (self.commits.latest() or {"months": {}})["months"]
        # Rebalancing writes a small month as one file and spreads a large one over many tasks.
        by_month = rows.withColumn("month", month_partition()).hint(
            "rebalance", "month"
        )
        folder = self._write(by_month, "month")
        new_partitions = (self._data / folder).listing()
        paths = {
            month: path for month, path in old_paths.items() if month not in months
        }
        paths |= {
            name.removeprefix("month="): f"{folder}/{name}" for name in new_partitions
        }
        self.commits.add({"schema": rows.schema.jsonValue(), "months": paths})
        self._discard_written([*old_paths.values(), *paths.values()])

    def months(self) -> dict[str, str]:
        """Return a mapping from each month to its partition folder."""
        return self._current()["months"]

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given months."""
        commit = self._current()
        partitions = commit["months"].items()
        selected_paths = [
            path for month, path in partitions if months is None or month in months
        ]
        return self._scan(commit, selected_paths)

    def _used_folders(self) -> list[str]:
        return list(self.months().values())


def month_partition(date: str = "date") -> Column:
    """Return the ``MonthlyTable`` partition value for a date column, such as '2021-03'."""
    return substring_index(col(date).cast("string"), "-", 2)


def list_month_partitions(rows: DataFrame) -> list[str]:
    """Collect the distinct months in ``rows``. The date range bounds the size of the result."""
    return [row[0] for row in rows.select(month_partition()).distinct().collect()]
