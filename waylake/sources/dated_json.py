"""JSON Lines datasets stored under ``data/ingest_date=<yyyy-MM-dd>/name=<name>`` in a layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from waylake.sources.lake import Lake

# The default timestamp format loses microsecond precision.
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_json(df: DataFrame, lake: Lake, layer: str, dataset_name: str) -> None:
    """Append records to their ``ingest_date`` partitions, preserving existing exports."""
    if "name" in df.columns:
        raise ValueError(
            "the column 'name' is taken by the data set's name; rename it first"
        )
    (
        df.hint("rebalance", "ingest_date")
        .withColumn("name", lit(dataset_name))
        .write.partitionBy("ingest_date", "name")
        .options(**_FORMAT_OPTIONS)
        .json(f"{lake.layer(layer)}/data", mode="append", ignoreNullFields=False)
    )


def read_json_export(
    spark: SparkSession, lake: Lake, layer: str, dataset_name: str, schema: str
) -> DataFrame:
    """Read an exported dataset with the given schema, plus ``ingest_date`` and ``name``."""
    base_path = f"{lake.layer(layer)}/data"
    # The glob stops Spark from listing files via a streaming sink's metadata log in this directory.
    return (
        spark.read.schema(f"{schema}, ingest_date date, name string")
        .options(basePath=base_path, pathGlobFilter="*.json", **_FORMAT_OPTIONS)
        .json(f"{base_path}/{{ingest_date=*,_SUCCESS}}")
        .where(col("name") == dataset_name)
    )
