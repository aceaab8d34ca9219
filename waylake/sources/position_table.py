"""A lake layer's position table, stored as plain Parquet and partitioned by vehicle.

The table is initially stored in the layer's ``data`` directory. Maintenance such as compaction
never modifies a committed file. It rewrites the table as a numbered *generation*, which atomically
becomes ``current`` when its final success marker is written. Readers and streams can therefore
keep running, and an interrupted rewrite has no effect.

Streams always append to ``data``, whose metadata log the downstream stream consumes. Rows appended
after a generation was written are visible to ``read()`` immediately, and are included in
``current`` from the next generation onward.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.streaming import StreamingQuery

from waylake.files import (
    SUCCESS_MARKER_OPTIONS,
    exists,
    list_committed_writes,
    configure_listing_parallelism,
    make_folder,
    configure_small_file_reads,
)
from waylake.operators.frames import empty_frame, repartition_for_write
from waylake.schemas import build_string_schema
from waylake.scratch import materialize
from waylake.sources.triggers import AVAILABLE_NOW, Trigger, build_file_stream_reader

PARTITION_COLUMN = "vehicle_id"

# An ID that is not a valid directory name would fail all subsequent writes. These rows go to a
# shared overflow partition, with the original ID kept in a separate column. Escaping can triple
# an ID's length, and directory names are limited to 255 bytes.
_OVERFLOW = "__OVERFLOW__"
_OVERFLOW_ID = "overflow_vehicle_id"
_IS_INVALID_PARTITION_VALUE = (
    f"octet_length({PARTITION_COLUMN}) > 80 OR contains({PARTITION_COLUMN}, char(0))"
    f" OR {PARTITION_COLUMN} IN ('{_OVERFLOW}', '__HIVE_DEFAULT_PARTITION__')"
)

# Each generation has a manifest of the most recent streamed files it includes. Older files are
# identified by modification time, with this tolerance for storage clock skew.
_ABSORBED_FILES_SCHEMA = "file string, modified_s bigint"
_CLOCK_SKEW_TOLERANCE_S = 3600


def _encode_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            _OVERFLOW_ID: expr(
                f"if({_IS_INVALID_PARTITION_VALUE}, {PARTITION_COLUMN}, NULL)"
            ),
            PARTITION_COLUMN: expr(
                f"if({_IS_INVALID_PARTITION_VALUE}, '{_OVERFLOW}', {PARTITION_COLUMN})"
            ),
        }
    )


def _decode_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, coalesce(_OVERFLOW_ID, PARTITION_COLUMN))


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into a few large files, for jobs that scan it multiple times.

    Copying the rows once is cheaper than reopening a file per vehicle on every scan.
    """
    return materialize(df.hint("rebalance", PARTITION_COLUMN))


@dataclass(frozen=True, eq=False)
class Snapshot:
    """A table's point-in-time ``rows``, with their source ``file``, and its next generation name."""

    table: "PositionTable"
    rows: DataFrame
    streamed_files: DataFrame
    successor: str

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the table's next generation without repartitioning it.

        Must not run concurrently with another ``replace`` or a batch ``append``.
        """
        generation_dir = f"{self.table.root}/generations/{self.successor}"
        encoded_df = _encode_partition_column(df.select(*self.table.columns))
        encoded_df.write.parquet(f"{generation_dir}/data", partitionBy=PARTITION_COLUMN)
        files_df = self.streamed_files.distinct()
        max_modified_s = files_df.agg(F.max("modified_s")).scalar()
        manifest_df = files_df.where(
            col("modified_s") >= max_modified_s - _CLOCK_SKEW_TOLERANCE_S
        )
        manifest_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{generation_dir}/absorbed"
        )


@dataclass(frozen=True)
class PositionTable:
    """A table of string columns under ``root``. An empty vehicle ID is read back as null."""

    spark: SparkSession
    root: str
    columns: tuple[str, ...]
    checkpoint: str

    @property
    def data(self) -> str:
        """Path to the initial data directory, which streams always append to."""
        return f"{self.root}/data"

    @property
    def current(self) -> str:
        """Path to the current version of the table, readable by any Parquet reader."""
        return self._folders(self.generations())[-1]

    def generations(self) -> list[str]:
        """List the names of committed generations, oldest first."""
        return list_committed_writes(self.spark, f"{self.root}/generations", "absorbed")

    def superseded(self) -> list[str]:
        """List directories superseded by later generations, for a retention job to delete."""
        return self._folders(self.generations())[int(self._is_streamed()) : -1]

    def append(self, df: DataFrame) -> None:
        """Append a batch of rows. Use only on tables that have no streaming writer."""
        self._by_vehicle(df).write.partitionBy(PARTITION_COLUMN).parquet(
            self.current, mode="append"
        )

    def append_stream(
        self, df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start an exactly-once streaming append, resuming from the layer's checkpoint."""
        return (
            self._by_vehicle(df)
            .writeStream.format("parquet")
            .partitionBy(PARTITION_COLUMN)
            .trigger(**trigger)
            .start(self.data, checkpointLocation=f"{self.root}/{self.checkpoint}")
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream rows as they arrive in ``data``. Table maintenance does not re-emit them."""
        make_folder(self.spark, self.data)
        configure_small_file_reads(self.spark)
        stream_df = build_file_stream_reader(
            self.spark, self._schema, max_files
        ).parquet(self.data)
        return _decode_partition_column(stream_df).select(*self.columns)

    def read(self, *vehicle_ids: str) -> DataFrame:
        """Read the table, optionally filtering to ``vehicle_ids`` with partition pruning."""
        stored_df, _ = self._stored(self.generations())
        if not vehicle_ids:
            return _decode_partition_column(stored_df).select(*self.columns)
        pruned_df = _decode_partition_column(
            stored_df.where(col(PARTITION_COLUMN).isin(*vehicle_ids, _OVERFLOW))
        )
        return pruned_df.where(col(PARTITION_COLUMN).isin(*vehicle_ids)).select(
            *self.columns
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current table to inspect and optionally replace."""
        generations = self.generations()
        stored_df, streamed_files_df = self._stored(generations)
        df = _decode_partition_column(stored_df).select(*self.columns, "file")
        return Snapshot(
            self, df, streamed_files_df, f"{len(generations):06d}-{uuid.uuid4().hex}"
        )

    @property
    def _schema(self) -> str:
        # Put the partition column last, or a stream started on an empty directory misaligns columns.
        return build_string_schema(
            sorted(
                (*self.columns, _OVERFLOW_ID), key=lambda name: name == PARTITION_COLUMN
            )
        )

    def _by_vehicle(self, df: DataFrame) -> DataFrame:
        """Repartition so each write produces one file per vehicle, splitting skewed vehicles."""
        return repartition_for_write(
            _encode_partition_column(df.select(*self.columns)), PARTITION_COLUMN
        )

    def _folders(self, generations: list[str]) -> list[str]:
        return [
            self.data,
            *(f"{self.root}/generations/{name}/data" for name in generations),
        ]

    def _is_streamed(self) -> bool:
        return exists(self.spark, f"{self.root}/{self.checkpoint}")

    def _stored(self, generations: list[str]) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows and the streamed files they include."""
        stored_df = self._scan(self._folders(generations)[-1])
        if not self._is_streamed():
            return stored_df, empty_frame(self.spark, _ABSORBED_FILES_SCHEMA)
        if not generations:
            return stored_df, stored_df.select("file", "modified_s")
        manifest_path = f"{self.root}/generations/{generations[-1]}/absorbed"
        manifest_df = self.spark.read.schema(_ABSORBED_FILES_SCHEMA).parquet(
            manifest_path
        )
        (max_modified_s,) = manifest_df.agg(F.max("modified_s")).first()
        recent_df = self._scan(self.data).where(
            col("modified_s") >= (max_modified_s or 0) - _CLOCK_SKEW_TOLERANCE_S
        )
        appended_df = recent_df.join(manifest_df, "file", "left_anti")
        return stored_df.unionByName(appended_df), manifest_df.unionByName(
            recent_df.select(*manifest_df.columns)
        )

    def _scan(self, path: str) -> DataFrame:
        configure_listing_parallelism(self.spark)
        configure_small_file_reads(self.spark)
        return (
            self.spark.read.schema(self._schema)
            .parquet(path)
            .selectExpr(
                "*",
                "substring_index(_metadata.file_path, '/', -2) AS file",
                "unix_seconds(_metadata.file_modification_time) AS modified_s",
            )
        )
