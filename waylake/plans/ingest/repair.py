"""Repair unambiguous formatting errors in quarantined rows so they can be replayed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from waylake.plans.ingest.validation import validate_rows
from waylake.schemas import LANDING_COLUMNS

_COORDINATE_REPAIR_RULE = (r"\A\s*([+-]?\d+)[.,](\d+)[df]?\s*\z", "$1.$2")

# Regex (pattern, replacement) per field, for unambiguous formatting errors only: decimal commas,
# type suffixes, ISO 8601 timestamps, and progress with no percent sign or with a fractional part.
REPAIR_RULES = {
    "latitude": _COORDINATE_REPAIR_RULE,
    "longitude": _COORDINATE_REPAIR_RULE,
    "data_timestamp": (
        r"\A\s*(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(\.\d+)?Z?\s*\z",
        "$1 $2",
    ),
    "progress": (r"\A\s*(\d{1,3})(\.\d+%|%?)\s*\z", "$1%"),
}


def repair_quarantined_rows(quarantined_df: DataFrame) -> DataFrame:
    """Apply ``REPAIR_RULES`` and return the rows that now pass validation, as landing rows.

    ``rejected_for`` holds the original rejection reason. No values are imputed: rows with missing
    or impossible values are excluded.
    """
    repaired_df = quarantined_df.withColumnRenamed(
        "reason", "rejected_for"
    ).withColumns(
        {name: regexp_replace(name, *rule) for name, rule in REPAIR_RULES.items()}
    )
    return (
        validate_rows(repaired_df)
        .where("reason IS NULL")
        .select(*LANDING_COLUMNS, "rejected_for")
    )
