"""Run the lake's jobs. The lake, the topic and credentials come from the environment or .env."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, current_date, desc

from waylake.catalog import all_queries
from waylake.env_file import load_env_file
from waylake.plans.ingest.common_layer import CommonLayer
from waylake.plans.ingest.compaction import FILE_ROWS, compact
from waylake.plans.ingest.retention import archive_expired_trips
from waylake.plans.places.build_job import run_gazetteer_job
from waylake.plans.places.deliveries import read_delivered_places
from waylake.plans.places.gazetteer import (
    GazetteerRules,
    publish_gazetteer,
    build_region_table,
)
from waylake.plans.places.geocoder import Geocoder
from waylake.plans.places.refresh import VersionedGazetteer, relabel_staging
from waylake.plans.roads.events import STRIDE, publish_routes
from waylake.schemas import INPUT_TABLES
from waylake.scratch import scratch_scope
from waylake.session import build_session
from waylake.sources.dated_json import export_json
from waylake.sources.inputs import Inputs
from waylake.sources.lake import LAYERS, Lake, configure_azure_auth
from waylake.sources.place_files import read_archives, read_lines
from waylake.sources.position_table import PositionTable
from waylake.sources.route_files import read_route_documents
from waylake.sources.topic import KafkaTopic, topic_from_environment
from waylake.sources.triggers import AVAILABLE_NOW, Trigger, every
from waylake.streaming import activity, lake_jobs, status, trip_events
from waylake.streaming.bookings import run_bookings

Arguments = argparse.Namespace

LIVE_TABLES = {
    "distinct_reports": activity.DistinctReports,
    "locality_windows": activity.LocalityWindows,
    "vehicle_sessions": activity.VehicleSessions,
    "latest_positions": status.LatestPositions,
    "trip_status": status.TripStatus,
    "ingest_health": status.IngestHealth,
    "province_crossings": trip_events.ProvinceCrossings,
    "silence_alerts": trip_events.SilenceAlerts,
    "destination_arrivals": trip_events.DestinationArrivals,
}


def _build_trigger(args: Arguments) -> Trigger:
    return AVAILABLE_NOW if args.catch_up else every(args.every)


def _load_gazetteer_rules(spark: SparkSession, args: Arguments) -> GazetteerRules:
    regions = spark.read.schema(INPUT_TABLES["region_codes"])
    return GazetteerRules(
        read_lines(spark, args.provinces),
        regions.parquet(args.regions) if args.regions else build_region_table(spark),
        country=args.country,
        province_key=(
            ("admin1_code", "admin2_code") if args.long_keys else ("admin2_code",)
        ),
    )


def _gazetteer(spark: SparkSession, args: Arguments) -> None:
    """Build the gazetteer from a place dump, replacing the stored one."""
    lines = read_lines(spark, args.dump, f"{args.country}.txt")
    run_gazetteer_job(
        lines, _load_gazetteer_rules(spark, args), Lake.from_environment(), args.copy
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge ZIP deliveries of places into the gazetteer, and publish the result."""
    lake = Lake.from_environment()
    member = f"{args.country}.txt"
    places = VersionedGazetteer.in_lake(spark, lake, _load_gazetteer_rules(spark, args))
    if args.dump:
        places.reset(read_lines(spark, args.dump, member))
    elif not places.table.next_load():
        raise SystemExit("the first refresh needs --dump, the place dump to start from")
    places.merge(read_delivered_places(read_archives(spark, args.archives), member))
    publish_gazetteer(places.as_gazetteer(), lake.static)


def _relabel(spark: SparkSession, args: Arguments) -> None:
    """Correct the labels stored in staging to those of the current gazetteer."""
    lake = Lake.from_environment()
    moves = relabel_staging(lake.staging_table(spark), Geocoder.from_lake(spark, lake))
    moves.orderBy(desc("row_count")).show(truncate=False)


def _landing(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the landing table."""
    messages = topic_from_environment().stream(spark)
    lake_jobs.start_landing(
        messages, Lake.from_environment(), _build_trigger(args)
    ).awaitTermination()


def _staging(spark: SparkSession, args: Arguments) -> None:
    """Stream the landing table into staging, labelling every position."""
    lake = Lake.from_environment()
    landed = lake.landing_table(spark).stream(args.max_files)
    lake_jobs.start_staging(landed, lake, _build_trigger(args)).awaitTermination()


def _chain(spark: SparkSession, args: Arguments) -> None:
    """Run the landing and staging streams together."""
    messages = topic_from_environment().stream(spark)
    lake_jobs.run_chain(messages, Lake.from_environment(), _build_trigger(args))


def _dead_letters(spark: SparkSession, args: Arguments) -> None:
    """Stream unreadable and incomplete messages into the dead-letter table."""
    messages = topic_from_environment().stream(spark)
    lake = Lake.from_environment()
    lake_jobs.start_dead_letters(
        messages, lake, _build_trigger(args)
    ).awaitTermination()


def _live(spark: SparkSession, args: Arguments) -> None:
    """Keep one of the live tables current, under live/ in the common layer."""
    lake = Lake.from_environment()
    kind = LIVE_TABLES[args.table]
    if "trips" in kind.sources and not args.inputs:
        raise SystemExit(
            f"{args.table} needs --inputs, the folder that holds trips.parquet"
        )
    sources = {
        "position_messages": lambda: topic_from_environment().stream(spark),
        "landing_positions": lambda: lake.landing_table(spark).stream(),
        "trips": lambda: Inputs(spark, args.inputs).stream("trips"),
    }
    geocoder = Geocoder.from_lake(spark, lake) if kind.needs_geocoder else None
    table = kind(spark, f"{lake.common}/live/{args.table}", geocoder)
    streams = [sources[name]() for name in kind.sources]
    table.start(*streams, trigger=_build_trigger(args)).awaitTermination()


def _common(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the common layer's fixes and quarantine from the landing table."""
    lake = Lake.from_environment()
    CommonLayer(spark, lake).rebuild(lake.landing_table(spark).read())


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the common layer's fixes, absorbing repeats and amendments."""
    messages = topic_from_environment().stream(spark)
    lake = Lake.from_environment()
    lake_jobs.start_common_merge(
        messages, lake, _build_trigger(args)
    ).awaitTermination()


def _get_position_table(spark: SparkSession, layer: str) -> PositionTable:
    lake = Lake.from_environment()
    return (
        lake.landing_table(spark) if layer == "landing" else lake.staging_table(spark)
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files of the landing or staging table."""
    compact(_get_position_table(spark, args.layer), args.file_rows)


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Move the trips that ended before a cut-off from landing into its archive."""
    archive_expired_trips(_get_position_table(spark, "landing"), args.cutoff)


def _locate(spark: SparkSession, args: Arguments) -> None:
    """Print the folder that holds the landing or staging table as plain Parquet."""
    print(_get_position_table(spark, args.layer).current)


def _bookings(spark: SparkSession, args: Arguments) -> None:
    """Take the trips requested since the last run through topic, landing, staging and common."""
    inputs = Inputs(spark, args.inputs)
    run_bookings(inputs, Lake.from_environment(), topic_from_environment(), args.until)


def _publish_routes(spark: SparkSession, args: Arguments) -> None:
    """Publish every booked trip's route to the topic as progress events."""
    inputs = Inputs(spark, args.inputs)
    topic = topic_from_environment()
    if isinstance(topic, KafkaTopic):
        topic = replace(
            topic, producer=dict(pair.split("=", 1) for pair in args.producer)
        )
    documents = (
        read_route_documents(spark, args.routes)
        if args.routes
        else inputs["route_documents"]
    )
    publish_routes(inputs["trips"], inputs["vehicles"], documents, topic, args.stride)


def _export_json(spark: SparkSession, args: Arguments) -> None:
    """Append a Parquet table to a layer as JSON files in dated folders."""
    date = col(args.dated_by).cast("date") if args.dated_by else current_date()
    records = spark.read.parquet(args.table).withColumn("ingest_date", date)
    export_json(records, Lake.from_environment(), args.layer, args.name)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a report or model on a folder of input tables."""
    query = all_queries()[args.name]
    options = {"cutoff": args.cutoff} if args.cutoff else {}
    if options and "cutoff" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} takes no --cutoff")
    result = query(spark, args.inputs, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def build_parser() -> argparse.ArgumentParser:
    """The command line. Each job leaves its function in the parsed arguments as ``job``."""
    parser = argparse.ArgumentParser(prog="waylake", description=__doc__)
    parser.add_argument(
        "--env-file", help="a file of settings (default: .env, if there is one)"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = job.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=_summary(job), description=_summary(job), parents=parents
        )
        added.set_defaults(job=job)
        return added.add_argument

    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--catch-up", action="store_true", help="stop once all input is processed"
    )
    stream.add_argument(
        "--every", type=float, default=0, help="least seconds between batches"
    )
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument("--provinces", required=True, help="the file of province codes")
    rules.add_argument(
        "--regions", help="Parquet table of region names (default: Spain's)"
    )
    rules.add_argument("--country", default="ES")
    rules.add_argument(
        "--long-keys", action="store_true", help="province codes include the region"
    )

    option = command(_gazetteer, rules)
    option("dump", help="the place dump, as text or as a .zip archive")
    option("--copy", help="a folder in which to keep a second copy")
    option = command(_refresh, rules)
    option("archives", help="folder of .zip deliveries")
    option("--dump", help="start again from this place dump")
    command(_relabel)
    for job in (_landing, _chain, _dead_letters, _merge):
        command(job, stream)
    command(_staging, stream)(
        "--max-files", type=int, help="most landing files per batch"
    )
    option = command(_live, stream)
    option("table", choices=LIVE_TABLES)
    option("--inputs", help="folder of input tables, for the stream of trip requests")
    command(_common)
    option = command(_compact)
    option("layer", choices=("landing", "staging"))
    option("--file-rows", type=int, default=FILE_ROWS)
    command(_expire)("cutoff", type=datetime.fromisoformat)
    command(_locate)("layer", choices=("landing", "staging"))
    option = command(_bookings)
    option("inputs", help="folder of input tables")
    option(
        "--until",
        type=datetime.fromisoformat,
        help="leave later requests for the next run",
    )
    option = command(_publish_routes)
    option("inputs", help="folder of input tables")
    option(
        "--routes",
        help="folder of <route_id>.json files, instead of the table of documents",
    )
    option("--stride", type=int, default=STRIDE)
    option(
        "--producer",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Kafka setting",
    )
    option = command(_export_json)
    option("table", help="the Parquet table to export")
    option("layer", choices=LAYERS)
    option("name", help="the data set's name")
    option("--dated-by", help="the column that dates each record (default: today)")
    option = command(_query)
    option("name", choices=all_queries(), metavar="NAME", help="see the command 'list'")
    option("inputs", help="folder of input tables")
    option(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    option(
        "--cutoff",
        type=datetime.fromisoformat,
        help="learn from, or expire, before this",
    )
    commands.add_parser("list", help="List the reports and models.").set_defaults(
        job=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job it names."""
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, query in all_queries().items():
            print(f"{name:30} {_summary(query)}")
        return
    if args.env_file or os.path.isfile(".env"):
        load_env_file(args.env_file or ".env")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waylake").setLevel(logging.INFO)
    spark = build_session(os.environ.get("SPARK_APP_NAME", "waylake"))
    configure_azure_auth(spark)
    with scratch_scope():
        args.job(spark, args)
