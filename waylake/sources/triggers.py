"""Streaming triggers and micro-batch size limits."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from waylake.files import configure_listing_parallelism
from waylake.settings import BATCH_BYTES

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, bool | str]

# Process all available data, then stop.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


def every(interval_s: float) -> Trigger:
    """Return a processing-time trigger with the given interval in seconds."""
    return {"processingTime": f"{int(interval_s * 1000)} milliseconds"}


def build_file_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None = None
) -> DataStreamReader:
    """Build a reader that caps each micro-batch at ``max_files`` if set, else ``BATCH_BYTES``."""
    configure_listing_parallelism(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.get(spark))
