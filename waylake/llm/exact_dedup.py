"""Sort-based exact deduplication that compares full texts, so hash collisions are harmless.

Texts are range partitioned on sampled bounds, Spark's external sort makes duplicates adjacent, and
a scan compares each text with the previous one. Large duplicate groups can span partitions, and
their parts are merged by comparing one representative text from each.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    substring,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from waylake.llm.documents import document_key, select_kept_documents
from waylake.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

# Range bounds use this many prefix bytes plus a full-text hash, to limit the collected sample size.
_SPLITTER_BYTES = 16

_PASSTHROUGH_COLUMNS = ("key", "position", "digest")


def unchanged(text: Column) -> Column:
    """Return the text without normalisation."""
    return text


def without_case_and_spacing(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces, and trim it."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def _sort_by_content(df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Sort equal ``content`` together, the row to keep first; add ``position`` and ``digest``."""
    id_order = {"smallest": asc, "largest": desc}[keep]
    range_keys = [substring("content", 1, _SPLITTER_BYTES), "hash"]
    tiebreakers = ["key.anonymous", id_order("key.id"), "key.text_hash"]
    return (
        df.repartitionByRange(*range_keys, *tiebreakers)
        .sortWithinPartitions(*range_keys, "content", *tiebreakers)
        .withColumn("position", monotonically_increasing_id())
        .withColumn("digest", sha2("content", 256))
    )


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each sorted row with the start position of its run of equal content.

    Only a run with the first or last hash of a batch can continue in another partition. The first
    row of such a run stores its content in ``border``.
    """
    prev_content, prev_run = None, -1
    for batch in filter(len, batches):
        content = batch["content"]
        hashes = batch["hash"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(content[0].as_py() != prev_content, content_changed)
        run = np.maximum.accumulate(
            np.where(is_run_start, batch["position"].to_numpy(), prev_run)
        )
        is_boundary = is_run_start & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        boundary_content = content.take(
            pa.array(np.arange(len(batch)), mask=~is_boundary)
        )
        passthrough_cols = {name: batch[name] for name in _PASSTHROUGH_COLUMNS}
        yield pa.record_batch(
            {**passthrough_cols, "run": run, "border": boundary_content}
        )
        prev_content = content[-1].as_py()
        prev_run = run[-1]


def _resolve_duplicates(df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Compute ``keep_id``, ``group_size`` and ``kept`` for each ``(key, content, hash)`` row."""
    df = _sort_by_content(df, keep)
    schema = StructType([df.schema[name] for name in _PASSTHROUGH_COLUMNS])
    schema = schema.add("run", "long").add("border", "binary")
    marked = materialize(df.mapInArrow(_mark_runs, schema))
    runs = marked.groupBy("run").agg(
        count("*").alias("rows"),
        min_by("key.id", "position").alias("id"),
        F.max("border").alias("border"),
    )
    # A group has at most one run per partition, and a run with a null border is a complete group.
    group_window = Window.partitionBy("border", when(isnull("border"), col("run")))
    groups = runs.select(
        "run",
        F.min("run").over(group_window).alias("kept_position"),
        min_by("id", "run").over(group_window).alias("keep_id"),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    return marked.join(groups, "run").selectExpr(
        "key", "keep_id", "group_size", "position = kept_position AS kept", "digest"
    )


def _hash_contents(
    docs: DataFrame, normalise: Normaliser, id_col: str, text_col: str
) -> DataFrame:
    content = normalise(coalesce(text_col, lit(""))).cast("binary")
    df = docs.select(
        document_key(id_col, text_col).alias("key"), content.alias("content")
    )
    return df.withColumn("hash", xxhash64("content"))


def duplicate_groups(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = unchanged,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Texts are duplicates if their normalised bytes are equal; null text is treated as empty. Each
    group keeps exactly one row, the one with the smallest or largest id, with null ids ranked last.
    Every occurrence of a repeated row is counted. The last column, ``digest``, is the SHA-256 of
    the normalised text, which identifies a group across runs and corpora.
    """
    decisions = _resolve_duplicates(
        _hash_contents(docs, normalise, id_col, text_col), keep
    )
    return decisions.withColumn("key", col("key.id")).withColumnRenamed("key", id_col)


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = unchanged,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``duplicate_groups`` flags as ``kept``, with all columns unchanged."""
    decisions = _resolve_duplicates(
        _hash_contents(docs, normalise, id_col, text_col), keep
    )
    return select_kept_documents(docs, document_key(id_col, text_col), decisions)
