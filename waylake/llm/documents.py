"""Column expressions and joins shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)

from waylake.scratch import materialize_with_metrics
from waylake.settings import BROADCAST_BYTES

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Per-key overhead in a broadcast hash table, excluding the bytes of the id itself.
_KEY_OVERHEAD_BYTES = 96


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that handles null or reused ids. Keys sort by id, nulls last."""
    return struct(
        isnull(id_col).alias("anonymous"),
        col(id_col).alias("id"),
        xxhash64(coalesce(text_col, lit(""))).alias("text_hash"),
    )


def packed(df: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Add ``temp_cols``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    aliased_cols = (value.alias(name) for name, value in temp_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct from ``packed``, adding or replacing ``result_cols``."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def estimate_key_bytes() -> Column:
    """Return an aggregate giving an upper bound on the broadcast size of the ``key`` column."""
    id_bytes = coalesce(octet_length(col("key.id").cast("string")), lit(0))
    return coalesce(F.sum(id_bytes + _KEY_OVERHEAD_BYTES), lit(0))


def key_lookup(df: DataFrame, estimated_bytes: int) -> DataFrame:
    """Select ``key``, broadcasting it if it fits the size limit to avoid shuffling text."""
    keys = df.select("key")
    return (
        broadcast(keys)
        if estimated_bytes <= BROADCAST_BYTES.get(df.sparkSession)
        else keys
    )


def select_kept_documents(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one row for each document flagged as ``kept``.

    ``decisions`` holds a ``key`` and a ``kept`` flag for every row of ``docs``. The joins use only
    the keys of dropped or duplicated documents.
    """
    affected_keys, metrics = materialize_with_metrics(
        decisions.groupBy("key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .where("NOT kept OR rows > 1"),
        size=estimate_key_bytes(),
        repeated=count_if("kept"),
    )
    df = packed(docs, key=key)
    result = df.join(key_lookup(affected_keys, metrics["size"]), "key", "left_anti")
    if metrics["repeated"]:
        duplicates = df.join(
            key_lookup(affected_keys.where("kept"), metrics["size"]), "key", "semi"
        )
        result = result.unionByName(duplicates.dropDuplicates(["key"]))
    return unpack_rows(result)
