"""Versioned Parquet tables that merge each delivery (a named batch of rows) exactly once.

Parquet files are immutable, and overwriting them in place loses data if the job fails mid-write.
Each delivery therefore writes its partitions to a new folder,

    <table>/<version>/<delivery>/<part>/

and then marks that folder as committed. `MergedTable` is copy-on-write: it rewrites the affected
partitions, which works best when they are small. `LoggedTable` is merge-on-read: it writes only
the delivery, which suits growing tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payatlas.operators.joins import broadcast_if_small, join_null_safe
from payatlas.operators.tallies import sum_columns
from payatlas.storage import (
    is_committed,
    mark_committed,
    materialize,
    remove_own_folder,
    stored_bytes,
    list_subfolders,
)

# Takes the existing rows of the affected partitions and the incoming rows; returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Rebalance by partition before writing if each task would otherwise write more files than this.
_FILES_PER_TASK = 8


class _Version(NamedTuple):
    delivery: str
    folders: dict[str, str]


class _VersionedTable(ABC):
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._known: tuple[_Version, ...] = ()
        self._written: set[str] = set()

    def has_delivery(self, delivery_id: str) -> bool:
        """Return whether the delivery has already been merged."""
        return delivery_folder_name(delivery_id) in (
            version.delivery for version in self._versions()
        )

    def superseded(self) -> list[str]:
        """List the folders superseded by newer versions, which a retention policy may delete."""
        current = set(self._current().values())
        folders = (
            folder
            for version in self._versions()
            for folder in version.folders.values()
        )
        return [folder for folder in folders if folder not in current]

    def remove_own_superseded(self) -> None:
        """Delete superseded folders written by this instance. DataFrames read earlier may fail."""
        for folder in self._written.intersection(self.superseded()):
            remove_own_folder(self.spark, folder)
            self._written.remove(folder)

    @abstractmethod
    def _current(self) -> dict:
        """Return the folders in the table's current snapshot."""

    def _commit(self, delivery_id: str, rows: DataFrame) -> None:
        folder = (
            f"{self.path}/{len(self._versions())}/{delivery_folder_name(delivery_id)}"
        )
        rows.write.parquet(folder, "overwrite", partitionBy="part")
        mark_committed(self.spark, folder)
        self._written.update(self._versions()[-1].folders.values())

    def _versions(self) -> tuple[_Version, ...]:
        """Return all committed versions, oldest first. Only uncached versions are looked up."""
        versions = list(self._known)
        while version := self._find(len(versions)):
            versions.append(version)
        self._known = tuple(versions)
        return self._known

    def _find(self, version_number: int) -> _Version | None:
        for delivery_folder in list_subfolders(
            self.spark, f"{self.path}/{version_number}"
        ):
            folder = f"{self.path}/{version_number}/{delivery_folder}"
            if is_committed(self.spark, folder):
                partitions = list_subfolders(self.spark, folder)
                return _Version(
                    delivery_folder, {part: f"{folder}/{part}" for part in partitions}
                )
        return None

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)


class MergedTable(_VersionedTable):
    """A single-writer, copy-on-write table partitioned by `locality` modulo `partitions`.

    `locality` must be an integer expression derived from the row's key, and must not change for
    the lifetime of the table. The fewer distinct values it has in a delivery, the less data is
    rewritten. If it is omitted, the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        locality: Column | None = None,
        partitions: int = 1024,
    ) -> None:
        super().__init__(spark, path, schema)
        self._is_partitioned = locality is not None
        locality = F.coalesce(locality, F.lit(0)) if self._is_partitioned else F.lit(0)
        self._partition = F.pmod(locality, F.lit(partitions)).alias("part")

    def read(self) -> DataFrame:
        """Read the table as of the last committed delivery."""
        return self._read(self._current().values())

    def merge(self, delivery_id: str, rows: DataFrame, merge_fn: MergeFunction) -> None:
        """Merge `rows` into the affected partitions, unless the delivery is already merged.

        `rows` is evaluated more than once, so it should be persisted or materialized.
        """
        if self.has_delivery(delivery_id):
            return
        affected = self._partitions_of(rows)
        existing = self._read(
            path for part, path in self._current().items() if part in affected
        )
        merged = merge_fn(existing, rows).select(*existing.columns, self._partition)
        if len(affected) > _FILES_PER_TASK:
            merged = merged.hint("rebalance", "part")

        self._commit(delivery_id, merged)

    def upsert(self, delivery_id: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert `rows`, replacing existing rows with the same keys. Key matching is null-safe."""

        def upsert_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            unchanged = join_null_safe(
                existing, incoming.select(*keys), keys, "left_anti"
            )
            return unchanged.unionByName(incoming)

        # Materialize even a replayed batch, or the streaming query would not commit its state.
        self.merge(delivery_id, materialize(rows), upsert_rows)

    def accumulate(
        self, delivery_id: str, totals: DataFrame, keys: Sequence[str]
    ) -> None:
        """Add `totals` to the existing rows with the same keys, summing each non-key column."""
        measures = sum_columns(
            *(column for column in totals.columns if column not in keys)
        )

        def sum_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return existing.unionByName(incoming).groupBy(*keys).agg(*measures)

        if not self.has_delivery(delivery_id):
            self.merge(delivery_id, materialize(totals), sum_by_key)

    def _current(self) -> dict[str, str]:
        """Map each partition to the folder holding its latest version."""
        return dict(
            entry for version in self._versions() for entry in version.folders.items()
        )

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        if not self._is_partitioned:
            return {"part=0"}
        return {
            f"part={row.part}"
            for row in rows.select(self._partition).distinct().collect()
        }


class LoggedTable(_VersionedTable):
    """A single-writer, merge-on-read table with one row per `keys`, stored as log segments.

    `reduce` must return one row per key and give the same result when applied incrementally. Each
    delivery is reduced separately and written as a segment. Once there are `max_segments`, the
    next write also compacts the newest segments, going back as long as each is no larger than all
    newer ones combined. A row is thus rewritten only when its segment would roughly double in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
        max_segments: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = keys
        self._reduce = reduce
        self._max_segments = max_segments

    def read(self) -> DataFrame:
        """Read the table as of the last committed delivery, merging only keys in delta segments."""
        segments = list(self._current().values())
        base = self._read(segments[:1])
        deltas = self._read(segments[1:])
        if len(segments) < 2:
            return base
        changed_keys = broadcast_if_small(deltas.select(*self._keys).distinct())
        changed = join_null_safe(
            base, changed_keys, self._keys, "left_semi"
        ).unionByName(deltas)
        unchanged = join_null_safe(base, changed_keys, self._keys, "left_anti")
        return unchanged.unionByName(self._reduce(changed))

    def add(self, delivery_id: str, rows: DataFrame) -> None:
        """Upsert `rows` by key using `reduce`, unless the delivery is already merged."""
        if self.has_delivery(delivery_id):
            return
        segments_to_compact = self._due_for_compaction()
        start_version = min(segments_to_compact, default=len(self._versions()))
        merged = self._reduce(
            self._read(segments_to_compact.values()).unionByName(rows)
        )
        self._commit(delivery_id, merged.withColumn("part", F.lit(start_version)))

    def _current(self) -> dict[int, str]:
        """Return the active segments, oldest first, keyed by the first version each one covers."""
        active = {}
        for version in self._versions():
            for part, folder in version.folders.items():
                start_version = int(part.removeprefix("part="))
                active = {
                    start: path
                    for start, path in active.items()
                    if start < start_version
                }
                active[start_version] = folder
        return active

    def _due_for_compaction(self) -> dict[int, str]:
        segments = self._current()
        selected = {}
        total_bytes = 0
        for start_version in (
            reversed(segments) if len(segments) >= self._max_segments else ()
        ):
            size_bytes = stored_bytes(self.spark, segments[start_version])
            if len(selected) >= 2 and size_bytes > total_bytes:
                break
            selected[start_version], total_bytes = (
                segments[start_version],
                total_bytes + size_bytes,
            )
        return selected


def delivery_folder_name(delivery_id: str) -> str:
    """Encode a delivery ID as a unique, path-safe folder name."""
    return "from-" + quote(delivery_id, safe="").replace("%", "+")
