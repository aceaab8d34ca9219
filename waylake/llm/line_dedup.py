"""Cross-document line deduplication, for boilerplate such as menus, footers and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
)

from waylake.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    document_key,
    packed,
    unpack_rows,
)
from waylake.operators.skew import skew_join
from waylake.scratch import materialize

_HASH_BYTES = 16


def _hashed_lines(df: DataFrame, min_chars: int) -> DataFrame:
    """Return the document ``key``, ``position`` and ``hash`` of each line meeting ``min_chars``."""
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    digest = unhex(sha2(ascii_lower(col("line")), 256))
    return (
        df.select("key", posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", trimmed_line)
        .where(length("line") >= min_chars)
        .select("key", "position", substring(digest, 1, _HASH_BYTES).alias("hash"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines duplicated across documents, and add ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds; a null or empty text counts as one empty line and is returned
    empty. Lines are compared after trimming ASCII whitespace and lower-casing A to Z. A line of at
    least ``min_chars`` code points that occurs in at least ``min_documents`` documents is removed
    from all of them, except that ``keep_first`` keeps it in the document with the smallest id.
    Duplicate rows count as one document and all get the same result.

    Counting uses only line hashes, with map-side aggregation; the texts are shuffled only once.
    """
    lines = split(coalesce(text_col, lit("")), "\n")
    packed_df = packed(docs, key=document_key(id_col, text_col), lines=lines)
    line_hashes_df = materialize(_hashed_lines(packed_df, min_chars))
    duplicate_hashes_df = (
        line_hashes_df.select("hash", "key")
        .distinct()
        .groupBy("hash")
        .agg(count("*").alias("documents"), F.min("key").alias("first"))
        .where(col("documents") >= min_documents)
    )
    lines_to_drop_df = skew_join(line_hashes_df, duplicate_hashes_df, "hash")
    if keep_first:
        lines_to_drop_df = lines_to_drop_df.where("key != first")
    drop_positions_df = lines_to_drop_df.groupBy("key").agg(
        collect_set("position").alias("dropped")
    )

    packed_df = skew_join(
        packed_df.drop("lines"), drop_positions_df, "key", "left"
    ).select(
        "row",
        split(coalesce(f"row.{text_col}", lit("")), "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return unpack_rows(
        packed_df,
        **{
            text_col: array_join(
                transform(keep_positions, lambda i: col("lines")[i]), "\n"
            )
        },
        n_lines=size("lines").cast("long"),
        n_dropped=size("dropped").cast("long"),
    )
