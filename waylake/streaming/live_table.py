"""Base class for continuously updated tables.

These jobs set no watermark: reports can arrive days late, clocks can be off by years, and no report
may be dropped. State is kept in Spark's state store, where each micro-batch looks up only its own
keys. The output table is written but never read, so batch cost is independent of history size.
The batch ID is used as the table's load ID, which makes replays idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waylake.plans.places.geocoder import Geocoder
from waylake.scratch import scratch_scope
from waylake.sources.load_table import UpsertTable
from waylake.sources.triggers import AVAILABLE_NOW, Trigger


class LiveTable(ABC):
    """A ``table`` maintained by a streaming query, stored with its checkpoint under ``folder``.

    Subclasses define the table's ``schema``, its upsert ``key``, and the names of its input tables
    in ``sources``.
    """

    schema: str
    key: tuple[str, ...]
    sources: tuple[str, ...] = ("position_messages",)
    needs_geocoder = False

    def __init__(
        self, spark: SparkSession, folder: str, geocoder: Geocoder | None = None
    ):
        if self.needs_geocoder and geocoder is None:
            raise ValueError(f"{type(self).__name__} needs a geocoder")
        self.spark = spark
        self.folder = folder
        self.geocoder = geocoder

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/table", self.schema, self.key)

    @abstractmethod
    def prepare(self, *source_dfs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame, which emits rows for the keys each micro-batch updates."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch emitted by ``prepare``. The batch must be evaluated only once."""
        self.table.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Read the current result."""
        return self.table.read()

    def start(
        self, *source_dfs: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return (
            self.prepare(*source_dfs)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *source_dfs: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*source_dfs).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.next_load():
            # This replayed batch is already written, but must still run for Spark to commit state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                self.apply(batch_df, batch_id)
