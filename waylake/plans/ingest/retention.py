"""Landing table retention: archive expired trips to keep the table size bounded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from waylake.files import make_folder
from waylake.functions.clock import timestamp_literal, parse_time
from waylake.functions.text import null_if_empty
from waylake.operators.frames import repartition_for_write
from waylake.operators.skew import skew_join
from waylake.schemas import build_string_schema
from waylake.scratch import materialize_with_metrics, scratch_scope
from waylake.sources.position_table import (
    PARTITION_COLUMN,
    PositionTable,
    materialize_compacted,
)


def _with_archive_date(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``archive_date``: the date of the trip's last timestamp if before ``cutoff``, else null.

    A row without a key is treated as its own trip. A trip with no valid timestamp never expires.
    """
    parsed_df = df.withColumns(
        {"trip": null_if_empty("key"), "time": parse_time("data_timestamp")}
    )
    trip_ends = (
        parsed_df.where("trip IS NOT NULL")
        .groupBy("trip")
        .agg(F.max("time").alias("end"))
    )
    end_time = coalesce("end", "time")
    date = when(end_time < timestamp_literal(cutoff), end_time.cast("date"))
    return skew_join(parsed_df, trip_ends, "trip", "left").select(
        *df.columns, date.alias("archive_date")
    )


def archive_expired_trips(landing: PositionTable, cutoff: datetime) -> None:
    """Move all rows of trips that ended before ``cutoff`` to the archive.

    Archived rows are written under the table's next generation and become visible only once it is
    committed. An interrupted run therefore cannot lose or duplicate rows, and reruns are idempotent.
    """
    snapshot = landing.snapshot()
    with scratch_scope():
        df = materialize_compacted(snapshot.rows.drop("file"))
        dated_df, metrics = materialize_with_metrics(
            _with_archive_date(df, cutoff), expired=count("archive_date")
        )
        if metrics["expired"]:
            expired_df = dated_df.where("archive_date IS NOT NULL").hint(
                "rebalance", "archive_date"
            )
            archive_path = f"{landing.root}/archive/generation={snapshot.successor}"
            expired_df.write.parquet(archive_path, partitionBy="archive_date")
            snapshot.replace(
                repartition_for_write(
                    dated_df.where("archive_date IS NULL"), PARTITION_COLUMN
                )
            )


def read_archive(landing: PositionTable) -> DataFrame:
    """Read the archived rows of committed generations, with their ``archive_date``."""
    archive_path = f"{landing.root}/archive"
    make_folder(landing.spark, archive_path)
    schema = (
        f"{build_string_schema(landing.columns)}, generation string, archive_date date"
    )
    df = landing.spark.read.schema(schema).parquet(archive_path)
    return df.where(col("generation").isin(landing.generations())).drop("generation")
