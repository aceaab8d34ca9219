"""Test readers, writers and connection settings without contacting a broker or storage account."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tests.awkward_inputs import zip_text
from tests.comparing import assert_same_rows, checks_jobs
from waylake.plans.places.deliveries import scan_archives
from waylake.plans.trips.queries import trip_track_export
from waylake.sources.dated_json import export_json, read_json_export
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake, build_azure_oauth_conf, configure_azure_auth
from waylake.sources.place_files import read_lines
from waylake.sources.route_files import read_route_documents

# Dummy credentials for testing.
AZURE_ENV = {
    "STORAGE_ACCOUNT_NAME": "acct",
    "TENANT_ID": "tenant",
    "CLIENT_ID": "client",
    "CLIENT_SECRET": "not-real",
}


def test_lake_location_is_read_from_environment():
    assert (
        Lake.from_environment(AZURE_ENV).common
        == "abfss://trips-info-container-common@acct.dfs.core.windows.net"
    )
    custom_lake = Lake.from_environment(
        {"WAYLAKE_ROOT": "hdfs:///lake/", "WAYLAKE_STAGING": "hdfs:///fast"}
    )
    assert custom_lake == Lake(
        "hdfs:///lake/landing", "hdfs:///fast", "hdfs:///lake/common"
    )
    with pytest.raises(ValueError, match="WAYLAKE_ROOT"):
        Lake.from_environment({})


def test_custom_container_name_requires_layer_placeholder():
    lake = Lake.from_environment({**AZURE_ENV, "STORAGE_CONTAINER": "fleet-{layer}"})
    assert lake.landing == "abfss://fleet-landing@acct.dfs.core.windows.net"
    with pytest.raises(ValueError, match="layer"):
        Lake.from_environment({**AZURE_ENV, "STORAGE_CONTAINER": "fleet"})


def test_credentials_propagate_to_hadoop_conf_and_must_be_complete(session_with):
    spark = session_with({})
    configure_azure_auth(spark, AZURE_ENV)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    settings = {
        name: hadoop_conf.get(f"fs.azure.account.{name}.acct.dfs.core.windows.net")
        for name in ("auth.type", "oauth2.client.id")
    }
    assert settings == {"auth.type": "OAuth", "oauth2.client.id": "client"}
    assert (
        len(build_azure_oauth_conf(AZURE_ENV)) == 5 and build_azure_oauth_conf({}) == {}
    )
    with pytest.raises(ValueError, match="CLIENT_SECRET"):
        build_azure_oauth_conf(AZURE_ENV | {"CLIENT_SECRET": ""})


@checks_jobs("cloud_lake_access")
def test_dry_run_access_check_passes_every_layer(result, sql):
    count = len(sql.rows("landing_positions"))
    assert_same_rows(
        [(r.layer, r.row_count, r.intact) for r in result],
        [(n, count, True) for n in ("landing", "staging", "common")],
    )


def test_lines_keep_file_order_across_splits_and_archives(session_with, tmp_path):
    spark = session_with({"spark.sql.files.maxPartitionBytes": 2000})
    lines = [f'{number}\t"Añón' for number in range(2000)]
    (tmp_path / "dump.txt").write_text("\n".join(lines), "utf-8")
    (tmp_path / "dump.zip").write_bytes(zip_text("\r\n".join(lines)))
    for name in ("dump.txt", "dump.zip"):
        assert_same_rows(
            read_lines(spark, str(tmp_path / name)).collect(), enumerate(lines, start=1)
        )
    with pytest.raises(ValueError, match="missing_member"):
        read_lines(spark, str(tmp_path / "dump.zip"), "FR.txt")


def test_unreadable_archives_are_reported(spark, awkward_dir, caplog):
    _, unreadable = scan_archives(Inputs(spark, awkward_dir)["place_archives"])
    expected = {6: "empty", 8: "missing_member"} | dict.fromkeys(
        [7, 10, 12, 13], "damaged"
    )
    assert dict(unreadable.select("archive_id", "problem").collect()) == expected
    assert "skipped 6 archives" in caplog.text


def test_route_files_are_read_whole_and_keyed_by_file_name(spark, tmp_path):
    (tmp_path / "a b+c.json").write_text('{\n"routes": []\n}')
    (tmp_path / "notes.txt").write_text("no route")
    assert_same_rows(
        read_route_documents(spark, str(tmp_path)).collect(),
        [("a b+c", '{\n"routes": []\n}')],
    )


@pytest.mark.parametrize("layer", ["common", "landing"])
def test_json_exports_append_and_round_trip_all_values(
    spark, awkward_dir, tmp_path, layer
):
    lake = Lake.under(str(tmp_path))
    schema = "text string, number double, time timestamp_ntz"
    lake.landing_table(spark).append_stream(
        Inputs(spark, awkward_dir).stream("landing_positions")
    ).awaitTermination()
    rows = [
        ("ñ\n😀", math.nan, datetime(2025, 5, 5, 1, 2, 3, 456789)),
        ("", -math.inf, datetime.min),
        (None,) * 3,
    ]
    df = spark.createDataFrame(rows, schema).withColumn(
        "ingest_date", lit(date(2025, 5, 5))
    )
    for name in ("007", "007", "other"):
        export_json(df, lake, layer, name)
    assert (tmp_path / layer / "data" / "ingest_date=2025-05-05" / "name=007").is_dir()
    restored = read_json_export(spark, lake, layer, "007", schema).collect()
    assert_same_rows(restored, [(*row, date(2025, 5, 5), "007") for row in rows] * 2)


def test_exported_tracks_are_geojson_features(spark, awkward_dir, tmp_path):
    count = trip_track_export(spark, awkward_dir, str(tmp_path / "tracks")).count()
    lines = [
        line
        for file in tmp_path.glob("tracks/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert len(lines) == count > 0
    for feature in map(json.loads, lines):
        assert (feature["type"], feature["geometry"]["type"]) == (
            "Feature",
            "LineString",
        )
        assert (
            len(feature["geometry"]["coordinates"]) == feature["properties"]["points"]
        )
