"""Read and write newline-delimited GeoJSON with one LineString Feature per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType


def write_line_features(df: DataFrame, path: str) -> None:
    """Write ``coordinates`` (longitude first) as LineStrings, with other columns as properties."""
    property_cols = [name for name in df.columns if name != "coordinates"]
    df.select(
        lit("Feature").alias("type"),
        struct(lit("LineString").alias("type"), "coordinates").alias("geometry"),
        struct(*property_cols).alias("properties"),
    ).write.json(path, ignoreNullFields=False)


def read_line_features(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read features as flattened ``properties`` columns followed by ``coordinates``."""
    schema = StructType.fromDDL("geometry struct<coordinates: array<array<double>>>")
    features_df = spark.read.json(
        path, schema=schema.add("properties", properties_schema)
    )
    return features_df.select("properties.*", "geometry.coordinates")
