"""Test that jobs on tables partitioned by vehicle batch partition discovery and scan files only once."""

from datetime import datetime

import pytest

from tests.watching import frames_written, count_position_table_scans, tasks_per_stage
from waylake.plans.ingest.connectivity import check_layers
from waylake.plans.ingest.retention import archive_expired_trips, read_archive
from waylake.plans.places.geocoder import Geocoder
from waylake.plans.places.refresh import relabel_staging
from waylake.schemas import INPUT_TABLES
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake


@pytest.fixture
def landing(session_with):
    spark = session_with({"spark.sql.maxMetadataStringLength": 1000})
    rows = [
        (f"t{n}", f"v{n % 2}", None, "40", "-3", f"202{n}-01-01 00:00:00", "5%")
        for n in range(4)
    ]
    return spark.createDataFrame(rows, INPUT_TABLES["landing_positions"])


def test_partition_discovery_uses_fewer_tasks_than_partitions(session_with, tmp_path):
    spark = session_with({})
    num_partitions = 40 * spark.sparkContext.defaultParallelism
    for vehicle_id in range(num_partitions):
        (tmp_path / f"landing/data/vehicle_id={vehicle_id}").mkdir(parents=True)
    with tasks_per_stage(spark) as task_counts:
        assert Lake.under(str(tmp_path)).landing_table(spark).read().count() == 0
    assert max(task_counts) <= num_partitions / 10


def test_relabelling_scans_staging_once(landing, awkward_dir, tmp_path):
    table = Lake.under(str(tmp_path)).staging_table(landing.sparkSession)
    table.append(
        landing.selectExpr("*", "key AS trip_id", "'stale' AS localidad_actual")
    )
    geocoder = Geocoder.from_inputs(Inputs(table.spark, awkward_dir))
    with frames_written(table.spark) as written_dfs:
        changes_df = relabel_staging(table, geocoder)
    assert count_position_table_scans(written_dfs) == 1
    assert sum(change.row_count for change in changes_df.collect()) == 4


@pytest.mark.parametrize("own", [None, 7])
def test_stream_limits_partition_discovery_parallelism_unless_overridden(
    session_with, tmp_path, own
):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark = session_with({conf_key: own} if own else {})
    Lake.under(str(tmp_path)).landing_table(spark).stream()
    assert int(spark.conf.get(conf_key)) == (
        own or 4 * spark.sparkContext.defaultParallelism
    )


def test_archiving_expired_trips_scans_landing_once(landing, tmp_path):
    table = Lake.under(str(tmp_path)).landing_table(landing.sparkSession)
    table.append(landing)
    with frames_written(table.spark) as written_dfs:
        archive_expired_trips(table, datetime(2021, 6, 1))
    assert count_position_table_scans(written_dfs) == 1
    assert (table.read().count(), read_archive(table).count()) == (2, 2)


def test_connectivity_check_scans_landing_and_staging_once_each(landing, tmp_path):
    with frames_written(landing.sparkSession) as written_dfs:
        layers = check_layers(Lake.under(str(tmp_path)), landing)
    assert count_position_table_scans(written_dfs) == 2
    assert [(row.row_count, row.intact) for row in layers.collect()] == [(4, True)] * 3
