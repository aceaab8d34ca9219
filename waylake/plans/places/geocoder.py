"""Reverse geocoding: look up the nearest locality for any pair of coordinate columns."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from waylake.functions.geo import END, POSITION, START, Point, distance_km
from waylake.functions.text import finite_or_null
from waylake.operators.nearest import NearestIndex
from waylake.plans.places.gazetteer import build_gazetteer_from_inputs, read_gazetteer
from waylake.schemas import FIX_KEY, LABEL_COLUMN, STAGING_COLUMNS
from waylake.sources.inputs import Inputs
from waylake.sources.lake import Lake

# Fallback label for a position with no nearest locality.
UNKNOWN_PLACE = "Desconocido"

# Break distance ties by file order, or by name if the gazetteer was stored without line numbers.
FILE_ORDER = ("line_no", "name", "province")


@dataclass(frozen=True)
class Geocoder:
    """Batch and streaming geocoder over a gazetteer snapshot. Tolerates invalid coordinates."""

    index: NearestIndex
    unknown: str = UNKNOWN_PLACE

    @classmethod
    def of(
        cls,
        gazetteer: DataFrame,
        tie_break: Sequence[str] = FILE_ORDER,
        unknown: str = UNKNOWN_PLACE,
    ) -> "Geocoder":
        """Build an exact geocoder with no distance limit or coordinate range validation."""
        return cls(NearestIndex.build(gazetteer, tie_break), unknown)

    @classmethod
    def from_inputs(cls, inputs: Inputs) -> "Geocoder":
        return cls.of(build_gazetteer_from_inputs(inputs))

    @classmethod
    def from_lake(cls, spark: SparkSession, lake: Lake) -> "Geocoder":
        return cls.of(read_gazetteer(spark, lake.static))

    @classmethod
    def approximate(cls, gazetteer: DataFrame, slack_km: float) -> "Geocoder":
        """Build a cheaper geocoder whose match is at most ``slack_km`` farther than the nearest."""
        return cls(NearestIndex.build(gazetteer, FILE_ORDER, slack_km=0.999 * slack_km))

    def locate(
        self, df: DataFrame, at: Point = POSITION, /, **attributes: str
    ) -> DataFrame:
        """Add one column per keyword, holding that attribute of the locality nearest to ``at``.

        ``at`` names any two columns or struct fields, latitude first. They may be numeric or
        string, and any value that is not a finite decimal number is treated as null. Supported
        attributes are ``label`` ("name, province"), ``name``, ``province``, ``comunidad``,
        ``line_no`` and ``distance_km``, e.g. ``locate(fixes, town="label", region="comunidad")``.
        Other columns are unchanged.
        """
        locality_col, distance_col = (
            f"_{prefix}_{uuid.uuid4().hex}" for prefix in ("locality", "km")
        )
        columns = {
            name: (
                col(distance_col)
                if attribute == "distance_km"
                else self._attribute(col(locality_col), attribute)
            )
            for name, attribute in attributes.items()
        }
        return (
            self.index.nearest(df, at, locality_col, distance_col)
            .withColumns(columns)
            .drop(locality_col, distance_col)
        )

    def label_text(
        self, df: DataFrame, output_col: str = LABEL_COLUMN, at: Point = POSITION
    ) -> DataFrame:
        """Add only the label column, using its staging column name by default."""
        return self.locate(df, at, **{output_col: "label"})

    def _attribute(self, locality: Column, attribute: str) -> Column:
        if attribute == "line_no":
            return locality["line_no"]
        name = coalesce(locality["name"], lit(""))
        derived = {"name": name, "label": concat(name, lit(", "), locality["province"])}
        text = derived.get(attribute, locality[attribute])
        return coalesce(when(locality.isNotNull(), text), lit(self.unknown))


def to_staging(landing: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Map each landing row to exactly one staging row, keeping its raw text and adding a label."""
    return geocoder.label_text(landing.withColumnRenamed("key", "trip_id")).select(
        *STAGING_COLUMNS
    )


def geocode_trip_endpoints(trips: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return the origin label, destination label and direct distance for each trip request."""
    requests = trips.select(
        "trip_id", *(finite_or_null(name).alias(name) for name in (*START, *END))
    )
    requests = geocoder.locate(requests.distinct(), START, origin="label")
    return geocoder.locate(requests, END, destination="label").select(
        "trip_id", "origin", "destination", distance_km(START, END).alias("direct_km")
    )


def find_nearest_localities(
    fixes: DataFrame, gazetteer: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` nearest localities for each fix, with their rank and distance."""
    ranked = NearestIndex.build(gazetteer, FILE_ORDER, count).ranked(
        fixes, POSITION, "locality"
    )
    return ranked.select(
        *FIX_KEY, "nearness", "locality.line_no", "locality.name", "distance_km"
    )
