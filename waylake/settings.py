"""Size limits for partitioning and batching. Each can be overridden in the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Average rows per slice when a hot key's ordered rows are split across tasks.
SLICE_ROWS = IntSetting("spark.waylake.sliceRows", 50_000)

# Number of rows a task holds in memory for an array computation.
BLOCK_ROWS = IntSetting("spark.waylake.blockRows", 100_000)

# Average rows per sort or aggregation task, used when the session's partition count is too low.
TASK_ROWS = IntSetting("spark.waylake.taskRows", 500_000)

# Maximum rows per bucket that a task compares against the other side of a many-to-many join.
BUCKET_ROWS = IntSetting("spark.waylake.bucketRows", 2_000)

# Maximum size in bytes of an index or key list to broadcast instead of shuffle.
BROADCAST_BYTES = IntSetting("spark.waylake.broadcastBytes", 64 * 1024 * 1024)

# Maximum input file bytes per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = IntSetting("spark.waylake.batchBytes", 4 * 1024**3)
