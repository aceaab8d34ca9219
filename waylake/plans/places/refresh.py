"""Apply incremental place updates to the gazetteer and backfill stored labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    struct,
    when,
)

from waylake.operators.frames import max_row_per_key, repartition_for_write
from waylake.operators.ordering import Ordering
from waylake.plans.places.gazetteer import (
    LOCALITY_VALUES,
    GazetteerRules,
    parse_place_lines,
)
from waylake.plans.places.geocoder import Geocoder
from waylake.schemas import LABEL_COLUMN
from waylake.scratch import materialize, materialize_with_count, release
from waylake.sources.lake import Lake
from waylake.sources.load_table import UpsertTable
from waylake.sources.position_table import PositionTable, materialize_compacted

# Sort key that determines the latest version of a place. Dump rows have null archive columns.
_VERSION_COLUMNS = ("modification_date", "fetched_at", "archive_id", "line_no")
_CONTENT_COLUMNS = (
    "name",
    "lat",
    "lon",
    "feature_class",
    "feature_code",
    "admin1_code",
    "admin2_code",
)

# Break distance ties by dump order. Localities added later rank last, ordered by id.
_PRECEDENCE_COLUMNS = ("is_addition", "first_line", "geonameid")

# A place that is not a locality is kept as a tombstone, so an older version cannot restore it.
_SCHEMA = """
    geonameid string,
    first_line bigint,
    version struct<
        modification_date: string, fetched_at: timestamp_ntz, archive_id: bigint, line_no: bigint>,
    locality struct<name: string, province: string, comunidad: string, lat: double, lon: double>
"""


@dataclass(frozen=True)
class VersionedGazetteer:
    """A gazetteer table with one row per place id that supports upserts of delivered places."""

    table: UpsertTable
    rules: GazetteerRules

    @classmethod
    def in_lake(
        cls, spark: SparkSession, lake: Lake, rules: GazetteerRules
    ) -> "VersionedGazetteer":
        return cls(
            UpsertTable(spark, f"{lake.static}/places", _SCHEMA, ("geonameid",)), rules
        )

    def reset(self, place_lines: DataFrame) -> None:
        """Overwrite the table from a full dump."""
        versions = parse_place_lines(place_lines).selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS fetched_at",
            "CAST(NULL AS bigint) AS archive_id",
        )
        first_lines = versions.groupBy("geonameid").agg(
            F.min("line_no").alias("first_line")
        )
        self.table.overwrite(self._winners(versions).join(first_lines, "geonameid"))

    def merge(self, places: DataFrame) -> None:
        """Upsert the output of ``read_delivered_places``. Idempotent and order-independent."""
        incoming = self._winners(places.withColumnRenamed("member_line", "line_no"))
        existing = self.table.read().select(
            "geonameid", "first_line", col("version").alias("held")
        )
        updates = incoming.join(existing, "geonameid", "left").where(
            "held IS NULL OR version > held"
        )
        self.table.write(self.table.next_load(), updates)

    def localities(self) -> DataFrame:
        """Return the current localities, each with its id and its ``first_line`` in the dump."""
        current = self.table.read().where("locality IS NOT NULL")
        return current.select("geonameid", "first_line", "locality.*")

    def geocoder(self) -> Geocoder:
        """Build a geocoder from the current localities."""
        return Geocoder.of(self._ranked(), _PRECEDENCE_COLUMNS)

    def as_gazetteer(self) -> DataFrame:
        """Return the current localities in the gazetteer schema, numbered in precedence order."""
        ranked = self._ranked()
        numbered = Ordering.of(ranked, [], _PRECEDENCE_COLUMNS).number(
            ranked, "line_no"
        )
        return numbered.select("line_no", *LOCALITY_VALUES)

    def _ranked(self) -> DataFrame:
        return self.localities().withColumn("is_addition", isnull("first_line"))

    def _winners(self, versions: DataFrame) -> DataFrame:
        versions = versions.where("geonameid IS NOT NULL").withColumn(
            "version", struct(*_VERSION_COLUMNS)
        )
        latest = materialize(
            max_row_per_key(versions, ["geonameid"], ["version", *_CONTENT_COLUMNS])
        )
        localities = self.rules.localities(latest, "geonameid").select(
            "geonameid", struct(*LOCALITY_VALUES).alias("locality")
        )
        return latest.select("geonameid", "version").join(
            localities, "geonameid", "left"
        )


def compare_localities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots by place id, marking each locality added, removed, changed or unchanged."""

    def pack_values(localities: DataFrame, struct_col: str) -> DataFrame:
        return localities.select(
            "geonameid", struct(*LOCALITY_VALUES).alias(struct_col)
        )

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("changed")
    )
    return (
        pack_values(before, "old")
        .join(pack_values(after, "new"), "geonameid", "full")
        .select(
            "geonameid",
            change_type.alias("outcome"),
            coalesce("new", "old").alias("shown"),
        )
        .select("geonameid", "outcome", "shown.*")
    )


def relabel_staging(staging: PositionTable, geocoder: Geocoder) -> DataFrame:
    """Recompute stored labels and return row and vehicle counts for each changed label pair.

    The relabeled rows become the table's next generation. The write is skipped if no label changed.
    """
    snapshot = staging.snapshot()
    existing = materialize_compacted(snapshot.rows.drop("file"))
    relabeled = geocoder.label_text(
        existing.withColumnRenamed(LABEL_COLUMN, "old_label")
    )
    changes, change_count = materialize_with_count(
        relabeled.where(f"old_label IS DISTINCT FROM {LABEL_COLUMN}")
        .groupBy("vehicle_id", "old_label", col(LABEL_COLUMN).alias("new_label"))
        .agg(count("*").alias("row_count"))
    )
    if change_count:
        snapshot.replace(
            repartition_for_write(relabeled.select(*staging.columns), "vehicle_id")
        )
    release(existing)
    return changes.groupBy("old_label", "new_label").agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
    )
