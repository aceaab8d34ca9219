"""Read downloaded archives of new and updated places."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    sort_array,
    when,
)

from waylake.functions.geo import PLACE
from waylake.plans.places.gazetteer import GazetteerRules, parse_place_lines
from waylake.plans.places.geocoder import Geocoder
from waylake.scratch import materialize_with_metrics
from waylake.sources.place_files import DUMP_MEMBER, unpack_archives

log = logging.getLogger(__name__)


def scan_archives(
    archives: DataFrame, member: str = DUMP_MEMBER
) -> tuple[DataFrame, DataFrame]:
    """Unpack each archive once and return the places and the unreadable archives with their errors.

    Places retain their archive's columns and their ``member_line``. Unreadable archives are logged
    and do not fail the job.
    """
    lines, metrics = materialize_with_metrics(
        unpack_archives(archives, member),
        unreadable=count("problem"),
        problems=sort_array(collect_set("problem")),
    )
    if metrics["unreadable"]:
        log.warning(
            "skipped %d archives: %s",
            metrics["unreadable"],
            ", ".join(metrics["problems"]),
        )
    places = parse_place_lines(lines.where("problem IS NULL").drop("problem"))
    return places, lines.where("problem IS NOT NULL").drop("member_line", "line")


def read_delivered_places(archives: DataFrame, member: str = DUMP_MEMBER) -> DataFrame:
    """Return the places from all readable archives."""
    return scan_archives(archives, member)[0]


def check_places(
    places: DataFrame, rules: GazetteerRules, geocoder: Geocoder
) -> DataFrame:
    """Return the locality nearest to each delivered line's raw coordinates, with its distance.

    ``province_agrees`` compares the stated province with that locality's province. It is null if
    either province is unknown or the coordinates are invalid.
    """
    with_province = rules.with_province(places).withColumnRenamed(
        "province", "stated_province"
    )
    attributes = {"locality": "label", "near": "province", "distance_km": "distance_km"}
    geocoded = geocoder.locate(with_province, PLACE, **attributes)
    provinces = col("stated_province"), col("near")
    is_known = isnotnull("distance_km") & ~lit(rules.unknown).isin(*provinces)
    province_agrees = when(is_known, provinces[0] == provinces[1]).alias(
        "province_agrees"
    )
    return geocoded.select(
        "archive_id",
        "member_line",
        *PLACE,
        "locality",
        "distance_km",
        "stated_province",
        province_agrees
    )
