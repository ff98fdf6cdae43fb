"""A merge-on-read table that supports upserts and deletes without a full rewrite."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from ratewake.operators.rows import get_latest_per_key
from ratewake.sources.folders import Folder, ManagedFolder, child_path

# Tombstone flag: upserting a row with this column set to true deletes its key.
IS_DELETE = "is_delete"

_COMMITTED = "_COMMITTED"
_SEGMENT_NAME_PATTERN = re.compile(r"([0-9]{10})-from-([0-9]{10})")


class KeyedTable:
    """A table with one row per key, stored as a Parquet base segment plus delta segments.

    Each write creates a numbered segment that becomes visible only once its commit marker exists.
    Writes are therefore atomic, and their cost depends only on the rows written. Concurrent
    writers are not supported.

    By default, the last write wins for each key. If ``newest`` columns are given, the row with
    the highest values in them wins instead, which tolerates late, duplicate and out-of-order
    changes. Keys must not be null. Files are sorted by ``sort_by`` to enable data skipping for
    filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        library: str,
        name: str,
        schema: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        max_segments: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, child_path(library, name))
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._newest = list(newest)
        self._sort_by = list(sort_by)
        self._max_segments = max_segments
        self._written: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_segments())

    def read(self, with_deleted: bool = False) -> DataFrame:
        """Read the current snapshot (empty before the first write), optionally with tombstones."""
        segments = self._live_segments()
        if not segments:
            null_row = lit(None).cast(f"struct<{self._schema}>").alias("row")
            return self._spark.range(0).select(null_row).select("row.*").limit(0)
        snapshot = self._resolve(segments)
        return (snapshot if with_deleted else snapshot.filter(~col(IS_DELETE))).select(
            *self._columns
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` (one row per key) and return the stored rows."""
        return self._commit(df, supersedes_from=0)

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Insert, update or delete one row per key and return the stored changes."""
        self._merge_small_segments()
        return self._commit(changes)

    def sync(self, refreshed: DataFrame, stale: DataFrame) -> DataFrame:
        """Replace ``stale``, a subset of this table, with ``refreshed``, writing only the diff."""
        value_columns = [name for name in self._columns if name not in self._keys]
        old = stale.select(*self._keys, struct(*value_columns).alias("old"))
        new = refreshed.select(*self._keys, struct(*value_columns).alias("new"))
        diff = new.join(old, self._keys, "full").filter("new IS DISTINCT FROM old")
        return self.upsert(
            diff.select(*self._keys, "new.*", isnull("new").alias(IS_DELETE))
        )

    def compact(self) -> None:
        """Compact all delta segments into the base so that reads need no merge."""
        self._fold(self._live_segments())

    def unused_paths(self) -> list[str]:
        """List superseded and uncommitted segment paths, which a retention policy may delete."""
        live_segments = self._live_segments()
        return [
            self._path(name) for name in self._segments() if name not in live_segments
        ]

    def _segments(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _SEGMENT_NAME_PATTERN.fullmatch(name)
        ]

    def _live_segments(self) -> list[str]:
        """Return the committed segments that have not been superseded, oldest first."""
        live_segments: list[str] = []
        for name in reversed(self._segments()):
            is_superseded = live_segments and _parse_segment_number(
                name
            ) >= _parse_first_covered_segment(live_segments[-1])
            if not is_superseded and self._folder.holds(f"{name}/{_COMMITTED}"):
                live_segments.append(name)
        return live_segments[::-1]

    def _path(self, segment: str) -> str:
        return child_path(self._folder.path, segment)

    def _sizes(self, segments: Sequence[str]) -> list[int]:
        return [self._folder.child(name).size() for name in segments]

    def _scan(self, segments: Sequence[str]) -> DataFrame:
        schema = f"{self._schema}, {IS_DELETE} boolean, segment_no bigint"
        return self._spark.read.schema(schema).parquet(*map(self._path, segments))

    def _resolve(self, segments: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        if len(segments) == 1:
            return self._scan(segments)
        order_by = self._newest or ["segment_no"]
        base_size, *delta_sizes = self._sizes(segments)
        if 4 * sum(delta_sizes) > base_size:
            return get_latest_per_key(self._scan(segments), self._keys, order_by)
        # The deltas are small, so merge them with a join to avoid shuffling the base.
        base = self._scan(segments[:1])
        deltas = self._scan(segments[1:])
        unchanged = base.join(deltas, self._keys, "left_anti")
        if self._newest:
            deltas = deltas.unionByName(base.join(deltas, self._keys, "left_semi"))
        return unchanged.unionByName(get_latest_per_key(deltas, self._keys, order_by))

    def _commit(self, df: DataFrame, supersedes_from: int | None = None) -> DataFrame:
        next_number = max(map(_parse_segment_number, self._segments()), default=0) + 1
        name = f"{next_number:010d}-from-{next_number if supersedes_from is None else supersedes_from:010d}"
        is_delete = (
            IS_DELETE if IS_DELETE in df.columns else lit(False).alias(IS_DELETE)
        )
        segment_no = lit(next_number).cast("long").alias("segment_no")
        df = df.select(*self._columns, is_delete, segment_no)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._sort_by)
        segment = self._written[name] = ManagedFolder(
            self._spark, self._folder.path, name
        )
        df.write.parquet(segment.path, mode="append")
        segment.mark(_COMMITTED)
        return self._scan([name]).select(*self._columns)

    def _merge_small_segments(self) -> None:
        """Run size-tiered compaction once the segment limit is reached.

        Compaction starts at the oldest segment that is no larger than all newer ones combined,
        falling back to the two newest segments.
        """
        segments = self._live_segments()
        if len(segments) < self._max_segments:
            return
        sizes = self._sizes(segments)
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        self._fold(segments[next(candidate_indices, -2) :])

    def _fold(self, segments: Sequence[str]) -> None:
        if len(segments) < 2:
            return
        # Segments written by this instance and superseded by an earlier compaction no longer
        # have readers, so they are safe to delete.
        live_segments = self._live_segments()
        for name in [name for name in self._written if name not in live_segments]:
            self._written.pop(name).remove()
        clustered = self._resolve(segments).repartitionByRange(
            *self._sort_by, *self._keys
        )
        self._commit(
            clustered, supersedes_from=_parse_first_covered_segment(segments[0])
        )


def _parse_segment_number(segment: str) -> int:
    return int(_SEGMENT_NAME_PATTERN.fullmatch(segment)[1])


def _parse_first_covered_segment(segment: str) -> int:
    return int(_SEGMENT_NAME_PATTERN.fullmatch(segment)[2])
