"""End-to-end checks that the topic and the lake's storage can be written and read."""

import contextlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from waylake.files import make_folder, remove_folder
from waylake.functions.text import null_if_empty
from waylake.plans.ingest.common_layer import CommonLayer
from waylake.plans.places.geocoder import UNKNOWN_PLACE
from waylake.schemas import LABEL_COLUMN, MESSAGE_SCHEMA
from waylake.scratch import materialize, new_scratch_path
from waylake.sources.lake import LAYERS, Lake
from waylake.sources.position_table import materialize_compacted
from waylake.sources.topic import Topic
from waylake.sources.triggers import AVAILABLE_NOW


def round_trip_messages(topic: Topic, messages: DataFrame) -> DataFrame:
    """Publish messages, then consume the whole topic from its earliest offset and return it."""
    spark = messages.sparkSession
    topic.publish(messages)
    path = new_scratch_path(spark, "consumed")
    writer = topic.stream(spark).writeStream.format("parquet").trigger(**AVAILABLE_NOW)
    writer.start(
        f"{path}/data", checkpointLocation=f"{path}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{path}/data")


def _summarize_round_trip(
    lake: Lake, layer: str, sent: DataFrame, received: DataFrame
) -> DataFrame:
    checksum = F.sum(xxhash64(*sent.columns).cast("decimal(38)"))
    summary = struct(count("*").alias("row_count"), checksum.alias("checksum"))
    scheme, separator, _ = lake.layer(layer).partition(":")
    return received.agg(summary.alias("received")).select(
        lit(layer).alias("layer"),
        lit(scheme if separator else "default").alias("scheme"),
        "received.row_count",
        (col("received") == sent.agg(summary).scalar()).alias("intact"),
    )


def _round_trip_layers(temp_lake: Lake, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    landing = temp_lake.landing_table(spark)
    staging = temp_lake.staging_table(spark)
    common = CommonLayer(spark, temp_lake)

    df = df.withColumn("vehicle_id", null_if_empty("vehicle_id"))
    landing.append(df)
    landing_df = materialize_compacted(landing.read())
    staging_df = landing_df.withColumnRenamed("key", "trip_id").withColumn(
        LABEL_COLUMN, lit(UNKNOWN_PLACE)
    )
    staging.append(staging_df)
    published_df = common.publish("reports", landing_df, "key")
    return (
        _summarize_round_trip(temp_lake, "landing", df, landing_df)
        .union(_summarize_round_trip(temp_lake, "staging", staging_df, staging.read()))
        .union(_summarize_round_trip(temp_lake, "common", landing_df, published_df))
    )


def check_layers(lake: Lake, df: DataFrame) -> DataFrame:
    """Round-trip landing rows through a temporary table in each layer, using its writer and reader.

    Returns one row per ``layer`` with its URI ``scheme``, the ``row_count`` read back, and whether
    the count and checksum match (``intact``). The temporary tables are created in a new directory
    under each layer's ``access_checks`` and deleted afterwards. Existing tables are not modified.
    """
    subdir = f"access_checks/{uuid.uuid4().hex}"
    temp_lake = Lake(*(f"{lake.layer(layer)}/{subdir}" for layer in LAYERS))
    with contextlib.ExitStack() as cleanup:
        for path in map(temp_lake.layer, LAYERS):
            make_folder(df.sparkSession, path)
            cleanup.callback(remove_folder, df.sparkSession, path)
        return materialize(_round_trip_layers(temp_lake, df))
