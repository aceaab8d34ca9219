"""Input tables stored in one directory, each as a ``<name>.parquet`` file or subdirectory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waylake.schemas import INPUT_TABLES
from waylake.sources.triggers import build_file_stream_reader


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in ``schemas.INPUT_TABLES`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream."""
        # The file stream source rejects a single-file path, but accepts a glob that matches one.
        path_glob = f"{self.folder}/{{{name}.parquet}}"
        return build_file_stream_reader(self.spark, INPUT_TABLES[name]).parquet(
            path_glob
        )
