"""Job that builds the gazetteer and publishes it for the staging stream."""

import logging

from pyspark.sql import DataFrame

from waylake.plans.places.gazetteer import (
    GazetteerRules,
    preview_gazetteer,
    publish_gazetteer,
)
from waylake.sources.lake import Lake

log = logging.getLogger(__name__)


def run_gazetteer_job(
    place_lines: DataFrame,
    rules: GazetteerRules,
    lake: Lake,
    copy_folder: str | None = None,
) -> DataFrame:
    """Overwrite the lake's gazetteer, log its load counts and a preview, and return its rows."""
    published = publish_gazetteer(rules.build(place_lines), lake.static)
    if copy_folder:
        publish_gazetteer(published, copy_folder)
    counts = rules.load_counts(place_lines).first().asDict()
    log.info(
        "gazetteer loaded: %s", ", ".join(f"{name} {n:,}" for name, n in counts.items())
    )
    for locality in preview_gazetteer(published).collect():
        log.info("gazetteer preview: %s", locality.asDict())
    return published
