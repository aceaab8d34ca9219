"""Test that even large writes produce one file per non-hot vehicle, and tasks read many files."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from waylake.schemas import LANDING_COLUMNS
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake

# With tasks this small, a few thousand rows need more than the session's shuffle partitions.
SMALL_TASK_CONF = {
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
}


def generate_reports(
    spark: SparkSession, num_rows: int, vehicle_expr: str
) -> DataFrame:
    """Generate landing rows in eight partitions, with ``vehicle_expr`` evaluated on the row ID."""
    exprs = {"key": "sha2(string(id), 256)", "vehicle_id": f"string({vehicle_expr})"}
    columns = (
        f"{exprs.get(name, 'string(NULL)')} AS {name}" for name in LANDING_COLUMNS
    )
    return spark.range(num_rows, numPartitions=8).selectExpr(*columns)


def count_files_per_vehicle(lake_root: Path) -> Counter[str]:
    files = lake_root.glob("landing/data/*/*.parquet")
    return Counter(file.parent.name.removeprefix("vehicle_id=") for file in files)


@pytest.mark.parametrize("streamed", [True, False])
def test_large_write_splits_only_skewed_vehicle_partition(
    session_with, tmp_path, streamed
):
    spark = session_with(SMALL_TASK_CONF)
    df = generate_reports(spark, 24_000, "if(id % 3 = 0, 99, id % 20)")
    table = Lake.under(str(tmp_path)).landing_table(spark)
    if streamed:
        df.write.parquet(f"{tmp_path}/landing_positions.parquet")
        stream_df = Inputs(spark, str(tmp_path)).stream("landing_positions")
        table.append_stream(stream_df).awaitTermination()
    else:
        table.append(df)
    file_counts = count_files_per_vehicle(tmp_path)
    assert file_counts.pop("99") > 1
    assert file_counts == {str(vehicle_id): 1 for vehicle_id in range(20)}
    assert Counter(table.read().collect()) == Counter(df.collect())


@pytest.mark.parametrize("own", [None, "8m"])
def test_task_reads_multiple_vehicle_files_unless_open_cost_is_set(
    session_with, tmp_path, own
):
    overrides = {"spark.sql.files.openCostInBytes": own} if own else {}
    spark = session_with({"spark.sql.files.maxPartitionBytes": "4m", **overrides})
    num_vehicles = 8 * spark.sparkContext.defaultParallelism
    table = Lake.under(str(tmp_path)).landing_table(spark)
    table.append(generate_reports(spark, num_vehicles, "id"))
    num_tasks = table.read().rdd.getNumPartitions()
    assert num_tasks == num_vehicles if own else num_tasks <= num_vehicles / 4
    assert table.read().count() == num_vehicles


def test_streaming_task_reads_multiple_vehicle_files(session_with, tmp_path):
    spark = session_with({"spark.sql.files.maxPartitionBytes": "4m"})
    num_vehicles = 8 * spark.sparkContext.defaultParallelism
    table = Lake.under(str(tmp_path)).landing_table(spark)
    table.append(generate_reports(spark, num_vehicles, "id"))
    writer = (
        table.stream()
        .selectExpr("vehicle_id", "spark_partition_id() AS task")
        .writeStream
    )
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/seen").awaitTermination()
    output_rows = spark.read.parquet(f"{tmp_path}/seen").collect()
    assert sorted(int(row.vehicle_id) for row in output_rows) == list(
        range(num_vehicles)
    )
    assert len({row.task for row in output_rows}) <= num_vehicles / 4
