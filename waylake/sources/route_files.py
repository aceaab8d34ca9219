"""Read saved routing service responses, stored as one JSON document per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode


def read_route_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.json`` file's full contents as ``body``, with the file stem as ``route_id``."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.json").select(
        regexp_replace(file_name, r"\.json$", "").alias("route_id"),
        col("value").alias("body"),
    )
