"""Versioned Parquet tables with atomic commits.

Each write creates a new Parquet directory (a segment), then a manifest listing the segments of the new
version. The manifest takes effect once the empty marker file of its release exists. A failed write therefore
has no effect, and tables that share a release are updated atomically. Files are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import run_concurrently
from shoptrail.sources import files
from shoptrail.sources.schemas import Schema
from shoptrail.sources.tables import Partitioning, ImmutableTable, read_partition_dirs

# Number of merges after which the changed partitions are compacted.
COMPACT_EVERY = 32

# Placeholder partition value for unpartitioned tables.
_UNPARTITIONED = ""


@dataclass(frozen=True)
class _Manifest:
    """The metadata of one table version.

    Attributes:
        segments: The active partitions of each segment. Segment names sort from oldest to newest.
        removals: Tombstone segments. Each holds ``keys`` values and hides the matching rows of older segments.
        changed: The partitions affected by each merge since the last compaction.
        last_step: The step ID of the last append or merge, used to make retries idempotent.
    """

    segments: dict[str, list[str]] = field(default_factory=dict)
    removals: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    changed: list[list[str]] = field(default_factory=list)
    last_step: str | None = None


@dataclass(frozen=True)
class VersionedTable:
    """A table that supports concurrent readers and a single writer.

    Attributes:
        releases: The directory of release markers.
        pending: ID of an open release that the caller will commit. Until then, its writes are visible only
            within that release. If unset, each write commits as its own release.
        visible: IDs of the releases visible to a snapshot. If set, the table is read-only.
    """

    spark: SparkSession
    path: str
    schema: Schema
    releases: str
    partitioning: Partitioning | None = None
    pending: str | None = None
    visible: frozenset[str] | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current() is not None

    def partition_names(self) -> list[str]:
        """Return the values of the partitions that contain stored rows, as strings."""
        return sorted(
            {
                name
                for names in self._current_or_empty().segments.values()
                for name in names
            }
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values of ``rows``."""
        if self.partitioning is None:
            return [_UNPARTITIONED]
        return [
            row[0]
            for row in rows.select(self.partitioning.value()).distinct().collect()
        ]

    def folders(self) -> list[str]:
        """Return the current version's data directories. Others can be deleted once older versions have no readers."""
        version = self._current_or_empty()
        return self._row_folders(version) + [
            self._removal(name, ()).path for name in version.removals
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current rows, if any are committed. Passing ``partitions`` prunes the rest before file listing."""
        return self._read(self._current_or_empty(), partitions)

    def replace(self, rows: DataFrame, *, presorted: bool = False) -> None:
        """Overwrite the table with ``rows``. Set ``presorted`` if they are already clustered by partition."""
        self._commit(_Manifest(self._write(self._new_name(), rows, presorted)))

    def append(self, rows: DataFrame, step_id: str | None = None) -> None:
        """Append ``rows``, unless the last append or merge had the same ``step_id``."""
        version = self._current_or_empty()
        if step_id is None or step_id != version.last_step:
            segments = version.segments | self._write(self._new_name(), rows)
            self._commit(replace(version, segments=segments, last_step=step_id))

    def merge(
        self,
        step_id: str,
        keys: Sequence[str],
        *,
        remove: DataFrame,
        add: DataFrame,
        presorted: bool = False,
    ) -> None:
        """Delete the rows that match ``remove`` on ``keys`` and insert ``add``, unless ``step_id`` was the last step.

        Only the new rows and the deleted keys are written. ``remove`` must include the columns that determine
        its partitions, and a table must always be merged on the same keys. Set ``presorted`` if ``add`` is
        already clustered by partition.
        """
        version, name, keys = self._current_or_empty(), self._new_name(), list(keys)
        if step_id == version.last_step:
            return
        if version.removals and keys != version.keys:
            raise ValueError(f"{self.path} is merged on {version.keys}, not on {keys}")

        def write_tombstones() -> list[str]:
            if partitions := self.partitions_of(remove):
                self._removal(name, keys).write(remove.select(*keys).distinct())
            return list(map(str, partitions))

        new_segments, tombstone_partitions = run_concurrently(
            self.spark, lambda: self._write(name, add, presorted), write_tombstones
        )
        removals = (
            [*version.removals, name] if tombstone_partitions else version.removals
        )
        changed = [
            *version.changed,
            sorted({*tombstone_partitions, *new_segments.get(name, ())}),
        ]
        merged = _Manifest(
            version.segments | new_segments, removals, keys, changed, step_id
        )
        self._commit(
            self._compacted(merged) if len(changed) >= COMPACT_EVERY else merged
        )

    def upsert(self, step_id: str, keys: Sequence[str], rows: DataFrame) -> None:
        """Upsert ``rows`` on ``keys``. ``rows`` must be stored or materialized."""
        self.merge(step_id, keys, remove=rows, add=rows)

    def compact(self) -> None:
        """Rewrite the partitions changed by merges, dropping any that are now empty."""
        if (version := self._current_or_empty()).changed:
            self._commit(self._compacted(version))

    def _compacted(self, version: _Manifest) -> _Manifest:
        changed_partitions = {name for names in version.changed for name in names}
        unchanged = {
            segment: sorted(set(names) - changed_partitions)
            for segment, names in version.segments.items()
        }
        rewritten = self._write(
            self._new_name(), self._read(version, changed_partitions)
        )
        segments = {
            segment: names for segment, names in unchanged.items() if names
        } | rewritten
        return _Manifest(segments, last_step=version.last_step)

    def _read(self, version: _Manifest, partitions: Iterable | None) -> DataFrame:
        spec = self.partitioning
        storage_schema = {**self.schema, "segment": "string"} | (
            {spec.column: spec.kind} if spec else {}
        )
        df = read_partition_dirs(
            self.spark,
            f"{self.path}/rows",
            self._row_folders(version, partitions),
            storage_schema,
        )
        if version.removals:
            paths = [
                self._removal(name, version.keys).path for name in version.removals
            ]
            tombstone_schema = {
                name: storage_schema[name] for name in (*version.keys, "segment")
            }
            tombstones = read_partition_dirs(
                self.spark, f"{self.path}/removals", paths, tombstone_schema
            )
            join_conditions = [df[key] == tombstones[key] for key in version.keys] + [
                df.segment < tombstones.segment
            ]
            df = df.join(tombstones, join_conditions, "left_anti")
        return df.select(*self.schema)

    def _row_folders(
        self, version: _Manifest, partitions: Iterable | None = None
    ) -> list[str]:
        partition_filter = None if partitions is None else set(map(str, partitions))
        return [
            self._segment(segment).partition_path(name)
            for segment, names in version.segments.items()
            for name in names
            if partition_filter is None or name in partition_filter
        ]

    def _segment(self, name: str) -> ImmutableTable:
        return ImmutableTable(
            self.spark,
            f"{self.path}/rows/segment={name}",
            self.schema,
            self.partitioning,
        )

    def _removal(self, name: str, keys: Sequence[str]) -> ImmutableTable:
        return ImmutableTable(
            self.spark,
            f"{self.path}/removals/segment={name}",
            {key: self.schema[key] for key in keys},
        )

    def _write(
        self, name: str, rows: DataFrame, presorted: bool = False
    ) -> dict[str, list[str]]:
        segment = self._segment(name)
        segment.write(rows, presorted=presorted)
        partitions = (
            segment.partition_names() if self.partitioning else [_UNPARTITIONED]
        )
        return {name: partitions} if partitions else {}

    def _version_count(self) -> int:
        return files.count_entries(self.spark, f"{self.path}/versions")

    def _new_name(self) -> str:
        if self.visible is not None:
            raise RuntimeError(f"{self.path} cannot be written through a snapshot")
        return f"v{self._version_count():010}-{uuid.uuid4().hex}"

    def _commit(self, version: _Manifest) -> None:
        release_id = self.pending or uuid.uuid4().hex
        manifest_path = f"{self.path}/versions/{self._version_count()}/{release_id}"
        files.write_text(self.spark, manifest_path, json.dumps(asdict(version)))
        if not self.pending:
            files.touch(self.spark, f"{self.releases}/{release_id}")

    def _is_released(self, release_id: str) -> bool:
        if self.visible is not None:
            return release_id in self.visible
        return files.exists(self.spark, f"{self.releases}/{release_id}")

    def _current(self) -> _Manifest | None:
        for version_number in reversed(range(self._version_count())):
            version_dir = f"{self.path}/versions/{version_number}"
            for release_id in files.list_names(self.spark, version_dir):
                if release_id == self.pending or self._is_released(release_id):
                    return _Manifest(
                        **json.loads(
                            files.read_text(self.spark, f"{version_dir}/{release_id}")
                        )
                    )
        return None

    def _current_or_empty(self) -> _Manifest:
        return self._current() or _Manifest()
