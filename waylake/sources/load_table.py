"""Parquet tables built from numbered incremental loads, for jobs that must be idempotent.

Each load is a directory containing only the changes, and becomes visible once Spark commits it.
Writing an existing load ID is a no-op, so a stream can safely replay a batch after a restart.
Every 16 loads are compacted into one directory, every 16 of those into another, and so on. Reads
therefore open few directories, and write amplification stays logarithmic.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from waylake.files import SUCCESS_MARKER_OPTIONS, list_committed_writes
from waylake.operators.frames import empty_frame


class _Part(NamedTuple):
    """A directory containing the merged changes of loads ``first`` through ``last``."""

    first: int
    last: int
    path: str


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on all columns of ``right`` using null-safe equality."""
    join_keys = right.columns
    right = right.toDF(*(f"_other_{key}" for key in join_keys))
    return left.join(
        right, expr(" AND ".join(f"{key} <=> _other_{key}" for key in join_keys)), how
    )


def _with_tombstone_flag(df: DataFrame, removed: bool = False) -> DataFrame:
    return df.withColumn("_removed", lit(removed))


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where("NOT _removed").drop("_removed", "_load")


@dataclass(frozen=True)
class AppendTable:
    """A single-writer, append-only table. Files are sorted by ``key``."""

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]
    merge_every: int = 16

    def next_load(self) -> int:
        """Return the highest committed load ID plus one, or 0 if there are no loads."""
        return max((part.last for part in self._parts()), default=-1) + 1

    def write(self, load_id: int, df: DataFrame) -> None:
        """Write ``df`` as load ``load_id``, unless that load is already committed."""
        self._commit(load_id, _with_tombstone_flag(df))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the load ID ``before``."""
        parts = self._live_parts(before)
        return (
            _drop_tombstones(self._combine(parts))
            if parts
            else empty_frame(self.spark, self.schema)
        )

    def superseded(self) -> list[str]:
        """List directories no longer needed for reads or replays, for a retention job to delete."""
        latest_load_id = self.next_load() - 1
        required_parts = self._live_parts(before=latest_load_id)
        return [
            part.path
            for part in self._parts()
            if part.last < latest_load_id and part not in required_parts
        ]

    def _commit(self, load_id: int, df: DataFrame) -> None:
        if load_id < self.next_load():
            return
        self._store(load_id, load_id, df)
        compaction_span = 1
        while (load_id + 1) % (compaction_span * self.merge_every) == 0:
            compaction_span *= self.merge_every
        if compaction_span > 1:
            recent_parts = [
                part
                for part in self._live_parts()
                if part.last > load_id - compaction_span
            ]
            # Range-partition by key so that key lookups can skip unrelated files.
            self._store(
                recent_parts[0].first,
                load_id,
                self._combine(recent_parts).repartitionByRange(*self.key),
            )

    def _store(self, first_load_id: int, last_load_id: int, df: DataFrame) -> None:
        stored_schema = empty_frame(self.spark, self._stored_schema).schema
        df = (
            df.withColumn("_load", lit(last_load_id))
            .to(stored_schema)
            .sortWithinPartitions(*self.key)
        )
        path = (
            f"{self.folder}/{first_load_id:012d}-{last_load_id:012d}-{uuid.uuid4().hex}"
        )
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, _removed boolean, _load bigint"

    def _parts(self) -> list[_Part]:
        dir_names = list_committed_writes(self.spark, self.folder)
        return [
            _Part(*map(int, name.split("-")[:2]), f"{self.folder}/{name}")
            for name in dir_names
        ]

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        """Return the minimal set of parts covering the loads, oldest first."""
        live_parts: list[_Part] = []
        for part in sorted(self._parts(), key=lambda part: (part.first, -part.last)):
            if (before is None or part.last < before) and (
                not live_parts or part.first > live_parts[-1].last
            ):
                live_parts.append(part)
        return live_parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *(part.path for part in parts)
        )

    def _combine(self, parts: list[_Part]) -> DataFrame:
        return self._scan(parts)


class UpsertTable(AppendTable):
    """A table in which each load's rows replace all existing rows with the same key."""

    def replace(self, load_id: int, keys_df: DataFrame, df: DataFrame) -> None:
        """Upsert ``df`` like ``write``, and delete keys in ``keys_df`` that have no new rows."""
        changes_df = _with_tombstone_flag(df)
        if self._live_parts(before=load_id):
            tombstones_df = _with_tombstone_flag(
                keys_df.select(*self.key).distinct(), removed=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(load_id, changes_df)

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the entire table with ``df``."""
        self._store(0, self.next_load(), _with_tombstone_flag(df))

    def _combine(self, parts: list[_Part]) -> DataFrame:
        """Merge parts, keeping the rows from the latest load for each key.

        Only the later parts are aggregated; the large base part needs just an anti-join.
        """
        base_df = self._scan(parts[:1])
        if len(parts) == 1:
            return base_df
        changes_df = self._scan(parts[1:])
        latest_loads_df = changes_df.groupBy(*self.key).agg(
            F.max("_load").alias("_load")
        )
        unchanged_df = _null_safe_join(
            base_df, latest_loads_df.drop("_load"), "left_anti"
        )
        return unchanged_df.unionByName(
            _null_safe_join(changes_df, latest_loads_df, "left_semi")
        )


@dataclass(frozen=True)
class MergeOnReadTable(UpsertTable):
    """A table deduplicated on read, with ``choose`` selecting one row per key across all loads.

    Loads can therefore be written without reading the table. Each may have at most one row per key.
    """

    choose: Callable[[DataFrame], DataFrame] = field(kw_only=True)

    def _combine(self, parts: list[_Part]) -> DataFrame:
        df = self._scan(parts)
        return df if len(parts) == 1 else self.choose(df).select(*df.columns)
