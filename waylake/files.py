"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Write options that force the _SUCCESS marker on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing parallelism to a few tasks per core, unless already configured.

    By default Spark starts a task for every directory or file, up to 10,000 for each listing.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY, str(4 * spark.sparkContext.defaultParallelism)
        )


def configure_small_file_reads(spark: SparkSession) -> None:
    """Lower the file open cost to pack more small files per partition, unless already configured.

    By default Spark adds a 4 MB open cost to every file, which leaves partitions nearly empty.
    """
    if spark.conf.get(OPEN_COST_KEY, None) is None:
        spark.conf.set(OPEN_COST_KEY, "128k")


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, uri)
    fs.mkdirs(path)


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.exists(path)


def remove_folder(spark: SparkSession, uri: str) -> None:
    """Delete a directory recursively. Use this only on directories created by the current run."""
    fs, path = _get_fs_and_path(spark, uri)
    fs.delete(path, True)


def list_committed_writes(spark: SparkSession, uri: str, subdir: str = "") -> list[str]:
    """Return the sorted names of the directories under ``uri`` that have a ``_SUCCESS`` marker.

    If ``subdir`` is given, look for the marker in that subdirectory of each one instead.
    """
    marker = f"{subdir}/_SUCCESS" if subdir else "_SUCCESS"
    fs, pattern = _get_fs_and_path(spark, f"{uri}/*/{marker}")
    marker_paths = (
        status.getPath().toString() for status in fs.globStatus(pattern) or ()
    )
    return sorted(
        path.removesuffix(f"/{marker}").rpartition("/")[2] for path in marker_paths
    )
