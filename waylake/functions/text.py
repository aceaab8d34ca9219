"""Lenient parsers for text from trackers and place files. None of them raise on invalid input."""

import math
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, regexp_replace, substring_index, when

from waylake.functions import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_PERCENT_PATTERN = r"\A(?:100|0?\d?\d)%\z"
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"
_ASCII_SPACE = re.compile(r"\s+", re.ASCII)


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, returning null if it is invalid.

    A sign, an exponent and surrounding ASCII whitespace are allowed. A plain cast would also accept
    ``NaN``, ``1.5d`` and hexadecimal.
    """
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def to_percent(text: ColumnOrName) -> Column:
    """Parse text like ``45%`` (one to three digits, at most 100) as an integer, or return null."""
    text = as_column(text)
    return when(
        text.rlike(_PERCENT_PATTERN), substring_index(text, "%", 1).try_cast("int")
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def strip_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def _normalise_name(name: str) -> str:
    base_chars = (
        c
        for c in unicodedata.normalize("NFD", name)
        if unicodedata.category(c)[0] != "M"
    )
    return _ASCII_SPACE.sub(" ", "".join(base_chars).lower()).strip(" ")


def _normalise_names(names: pd.Series) -> pd.Series:
    return names.map(_normalise_name, na_action="ignore")


def fold_name(name: ColumnOrName) -> Column:
    """Normalise a name for matching: remove accents, lowercase, and trim and collapse whitespace.

    Spark has no Unicode decomposition, so this runs as a pandas UDF. Deduplicate the names first.
    """
    return pandas_udf(_normalise_names, "string")(name)
