"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one *node*, so duplicates add no work.
2. Nodes whose MinHash signatures match on a band share an LSH *bucket* and become candidates.
3. Candidates are compared on signatures alone, and most are pruned by the Bayesian test.
4. Texts are fetched only for the remaining candidates, and their exact similarity is computed.
5. Connected components of the verified pairs, or *links*, are the near-duplicate *classes*.

Steps 3 and 4 split large groups into slices, and a task compares two slices at a time (a *tile*).
Pairs exist only inside a tile, which emits a few rows per node regardless of its pair count.

Counting links requires every tile of a group, but finding its class does not: adjacent slices are
compared first, and only the nodes still unconnected are then compared with the whole group.
Deduplication therefore scales linearly, not quadratically, with the size of a near-duplicate group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    bool_and,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from waylake.llm.batches import lengths_to_offsets, chunk_strings, strings_to_bytes
from waylake.llm.documents import (
    document_key,
    select_kept_documents,
    estimate_key_bytes,
    key_lookup,
    text_or_empty,
)
from waylake.llm.minhash import SimilarityConfig, shingle_sets
from waylake.operators.components import local_connected_components, with_component
from waylake.operators.frames import spread, with_pushdown_barrier
from waylake.operators.skew import skew_join
from waylake.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from waylake.settings import IntSetting

# Target mean slice size, in nodes and in shingles. Neither affects the result.
SLICE_NODES = IntSetting("spark.waylake.llm.sliceDocuments", 1024)
SLICE_SHINGLES = IntSetting("spark.waylake.llm.sliceShingles", 400_000)

# Maximum distance between slices compared in the first pass, before connected nodes are skipped.
_INITIAL_SLICE_DISTANCE = 1


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` with the ``digest``, ``size`` and ``signature`` of its shingles."""

    @arrow_udf("digest binary, size long, signature binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_strings(batches):
            sets = shingle_sets(chunk, similarity.shingle_words)
            columns = {
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "size": [len(shingles) for shingles in sets],
                "signature": [row.tobytes() for row in similarity.signatures(sets)],
            }
            yield pa.record_batch(columns).to_struct_array()

    return with_pushdown_barrier(texts, sketch=sketch("text")).select("key", "sketch.*")


def _slice_index(num_slices: Column) -> Column:
    """Assign nodes to equal hash ranges, so slices mostly overlap across different slice counts."""
    return shiftright(shiftrightunsigned(xxhash64("node"), 32) * num_slices, 32)


def _with_bucket(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join members to their buckets, forcing a sort-merge join to prevent a broadcast.

    Spark estimates exploded data at one row per node, and would collect it all for a broadcast.
    """
    return skew_join(members.hint("merge"), buckets, "bucket")


def _candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes that share a bucket, with their ``home``, shared ``buckets`` and slice counts.

    ``home`` is the smallest node id across a node's shared buckets, so near duplicates usually
    have the same value.
    """
    num_bands, rows_per_band = similarity.banding
    band_values = substr(
        "signature", col("band") * rows_per_band + 1, lit(rows_per_band)
    )
    members = nodes.withColumn("band", explode(lit(list(range(num_bands))))).select(
        "node",
        shiftleft(xxhash64(band_values), 8).bitwiseOR(col("band")).alias("bucket"),
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("nodes"), F.min("node").alias("least"))
        .where("nodes > 1")
        .withColumn("slices", ceil(col("nodes") / SLICE_NODES.get(nodes.sparkSession)))
    )
    buckets = collect_list(struct("bucket", "slices")).alias("buckets")
    node_buckets = _with_bucket(members, shared_buckets).groupBy("node")
    node_buckets = node_buckets.agg(F.min("least").alias("home"), buckets)
    return node_buckets.join(nodes.select("node", "size", "signature"), "node")


def _slice_assignment(
    bucket: Column, side: Column, first: Column, last: Column
) -> Column:
    """Build a struct of a node's slice in a bucket and the range of slices to compare it with."""
    fields = {"bucket": bucket, "side": side, "first": first, "last": last}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _assign_nearby_slices(candidates: DataFrame, reach: int) -> DataFrame:
    """Add slice assignments (``seats``) pairing each slice with those up to ``reach`` away."""

    def build_assignment(entry: Column) -> Column:
        side = _slice_index(entry["slices"])
        first = greatest(side - reach, lit(0))
        last = least(side + reach, entry["slices"] - 1)
        return _slice_assignment(entry["bucket"], side, first, last)

    return candidates.withColumn("seats", transform("buckets", build_assignment))


def _assign_remaining_slices(candidates: DataFrame, reach: int) -> DataFrame:
    """Assign slices for the pairs not covered by ``reach``. Requires a ``component`` column.

    A bucket's largest component needs no more internal links. Every node outside it (``is_stray``)
    is compared with the whole bucket. Buckets with a single component are skipped.
    """
    members = candidates.select("node", "component", inline("buckets"))
    members = members.where(col("slices") > reach + 1)
    nodes_per_slice = SLICE_NODES.get(candidates.sparkSession)
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("nodes"))
        .groupBy("bucket")
        .agg(
            max_by("component", struct("nodes", "component")).alias("main"),
            ceil(F.max("nodes") / nodes_per_slice).alias("main_slices"),
            ceil((F.sum("nodes") - F.max("nodes")) / nodes_per_slice).alias(
                "stray_slices"
            ),
        )
        .where("stray_slices > 0")
    )
    main_slices = col("main_slices")
    minor_slices = col("stray_slices")
    in_minor_component = col("component") != col("main")
    side = when(in_minor_component, _slice_index(minor_slices)).otherwise(
        minor_slices + _slice_index(main_slices)
    )
    last = (
        when(in_minor_component, minor_slices + main_slices).otherwise(minor_slices) - 1
    )
    assignments = collect_list(
        _slice_assignment(col("bucket"), side, lit(0), last)
    ).alias("seats")
    assigned_nodes = _with_bucket(members, unresolved_buckets).groupBy("node")
    assigned_nodes = assigned_nodes.agg(
        assignments, bool_and(in_minor_component).alias("is_stray")
    )
    # Give nodes outside the main component their own blocks, so its texts are shuffled to few tiles.
    return assigned_nodes.join(candidates, "node").withColumn(
        "home", xxhash64("home", "is_stray")
    )


def _with_block(assigned_nodes: DataFrame) -> DataFrame:
    """Add each node's verification ``block``, which is a slice of its ``home`` group."""
    spark = assigned_nodes.sparkSession
    required_slices = greatest(
        F.count("*") / SLICE_NODES.get(spark), F.sum("size") / SLICE_SHINGLES.get(spark)
    )
    slice_counts = assigned_nodes.groupBy("home").agg(
        ceil(required_slices).alias("slices")
    )
    block = xxhash64("home", _slice_index(col("slices")))
    return skew_join(assigned_nodes, slice_counts, "home").select(
        "node", "signature", "seats", block.alias("block")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``tile`` so that no tile is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        buffered = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from buffered


def _prune_tiles(batch: pa.RecordBatch, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Prune candidate pairs and return the blocks containing each node's remaining candidates."""
    tile, band, side, other, node, block = (
        batch[name].to_numpy()
        for name in ("tile", "band", "side", "other", "node", "block")
    )
    signatures = strings_to_bytes(batch["signature"])[0].reshape(len(batch), -1)
    band_values = similarity.band_values(signatures)
    block_codes, blocks = pd.factorize(block)
    last_partner_blocks = np.full((2, len(batch)), -1)
    encoded_matches = [np.zeros(0, np.int64)]
    rows = np.arange(len(batch))
    rows_after = np.searchsorted(tile, tile, "right") - rows - 1
    for offset in range(1, rows_after.max() + 1):
        rows = rows[rows_after[rows] >= offset]
        left = rows[side[rows] == other[rows + offset]]
        # A pair may match on several bands, so evaluate it only for the first one.
        left = left[
            (band_values[left] == band_values[left + offset]).argmax(axis=1)
            == band[left]
        ]
        pairs = similarity.prune(signatures, np.stack([left, left + offset]))
        # A row's partners are processed in block order, so record a match only on a block change.
        for last_block, row, partner_block in zip(
            last_partner_blocks, pairs, block_codes[pairs[::-1]]
        ):
            encoded_matches.append(
                (row * len(blocks) + partner_block)[last_block[row] != partner_block]
            )
            last_block[row] = partner_block
    row, partner_block = np.divmod(
        pd.unique(np.concatenate(encoded_matches)), len(blocks)
    )
    return pa.record_batch(
        {"node": node[row], "side": block[row], "other": blocks[partner_block]}
    )


def _get_verification_tiles(
    assigned_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verification tiles per ``node``: its block as ``side``, a partner's as ``other``."""
    tile = xxhash64("bucket", least("side", "other"), greatest("side", "other"))
    tiles = (
        _with_block(assigned_nodes)
        .select("*", inline("seats"))
        .withColumn("other", explode(sequence("first", "last")))
        .withColumn("tile", tile)
        .selectExpr(
            "tile",
            "bucket & 255 AS band",
            "side",
            "other",
            "node",
            "block",
            "signature",
        )
    )

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_prune_tiles(batch, similarity) for batch in _rebatch_by_tile(batches))

    sorted_tiles = spread(tiles, "tile").sortWithinPartitions("tile", "block")
    return sorted_tiles.mapInArrow(prune, "node long, side long, other long").distinct()


def _exact_links(sets: list[np.ndarray], split: int, threshold: float) -> np.ndarray:
    """Return links between the first ``split`` sets and the rest, or among them if none remain."""
    sizes = np.fromiter(map(len, sets), np.int64)
    offsets = lengths_to_offsets(sizes)
    shingle_codes, unique_shingles = pd.factorize(np.concatenate(sets))
    links = [np.zeros((0, 2), np.int64)]
    for row in range(min(split, len(sets) - 1)):
        start = row + 1 if split == len(sets) else split
        membership = np.zeros(len(unique_shingles), np.int32)
        membership[shingle_codes[offsets[row] : offsets[row + 1]]] = 1
        is_shared = membership[shingle_codes[offsets[start] :]]
        intersection = np.add.reduceat(is_shared, offsets[start:-1] - offsets[start])
        matches = start + np.flatnonzero(
            intersection / (sizes[row] + sizes[start:] - intersection) >= threshold
        )
        links.append(np.column_stack([np.full(len(matches), row), matches]))
    return np.concatenate(links)


def _verified(visits: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify each tile, returning the ``links`` count and component ``root`` per linked ``node``."""

    def verify(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("side", "ascending"), ("node", "ascending")])
        side, node, copies = (
            tile[name].to_numpy() for name in ("side", "node", "copies")
        )
        sets = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
        pairs = _exact_links(
            sets, np.count_nonzero(side == side[0]), similarity.threshold
        )
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, pairs.ravel(), copies[pairs[:, ::-1].ravel()])
        root = node[local_connected_components(pairs, len(tile))]
        return pa.table({"node": node, "links": link_counts, "root": root}).filter(
            link_counts > 0
        )

    low = least("side", "other").alias("low")
    high = greatest("side", "other").alias("high")
    tiles = spread(
        visits.select(low, high, "side", "node", "copies", "text"), "low", "high"
    )
    return tiles.groupBy("low", "high").applyInArrow(
        verify, "node long, links long, root long"
    )


@dataclass(frozen=True, eq=False)
class _Join:
    """A sketched and bucketed corpus. ``most_slices`` is the slice count of its largest bucket."""

    similarity: SimilarityConfig
    texts: DataFrame
    sketches: DataFrame
    nodes: DataFrame
    candidates: DataFrame
    most_slices: int

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
    ) -> "_Join":
        texts = docs.select(
            document_key(id_col, text_col).alias("key"),
            text_or_empty(text_col).alias("text"),
        )
        sketches = materialize(_compute_sketches(texts, similarity))
        nodes = materialize(
            sketches.groupBy("digest", "size", "signature")
            .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        candidates, metrics = materialize_with_metrics(
            _candidates(nodes, similarity),
            most=zeroifnull(F.max(array_max("buckets.slices"))),
        )
        nodes = nodes.select("node", "digest", "key", "copies")
        return cls(similarity, texts, sketches, nodes, candidates, metrics["most"])

    def _links_among(self, assigned_nodes: DataFrame) -> DataFrame:
        tile_members = _get_verification_tiles(assigned_nodes, self.similarity).join(
            self.nodes.drop("digest"), "node"
        )
        tile_members, metrics = materialize_with_metrics(
            tile_members, size=estimate_key_bytes()
        )
        candidate_texts = self.texts.join(
            key_lookup(tile_members, metrics["size"]), "key", "semi"
        )
        # The texts are already sorted by key, so broadcasting them would only cost memory.
        tile_members = tile_members.hint("merge").join(
            candidate_texts.dropDuplicates(["key"]), "key"
        )
        return materialize(_verified(tile_members, self.similarity))

    def all_links(self) -> DataFrame:
        """Return all links, each counted exactly once, in the output schema of ``_verified``."""
        return self._links_among(
            _assign_nearby_slices(self.candidates, reach=self.most_slices)
        )

    def connecting_links(self) -> DataFrame:
        """Return enough links to produce the same connected components as ``all_links``."""
        links = self._links_among(
            _assign_nearby_slices(self.candidates, _INITIAL_SLICE_DISTANCE)
        )
        if self.most_slices <= _INITIAL_SLICE_DISTANCE + 1:
            return links
        large_bucket_nodes = self.candidates.where(
            array_max("buckets.slices") > _INITIAL_SLICE_DISTANCE + 1
        )
        large_bucket_nodes = materialize(_with_components(large_bucket_nodes, links))
        assigned_nodes, count = materialize_with_count(
            _assign_remaining_slices(large_bucket_nodes, _INITIAL_SLICE_DISTANCE)
        )
        return links.union(self._links_among(assigned_nodes)) if count else links

    def classes(self, links: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``n_links``, ``class_size`` and its class's ``first`` key."""
        linked_nodes = links.groupBy("node").agg(F.sum("links").alias("links"))
        linked_nodes = materialize(
            _with_components(linked_nodes, links).join(self.nodes, "node")
        )
        classes = linked_nodes.groupBy("component").agg(
            F.min("key").alias("first"), F.sum("copies").alias("class_size")
        )
        linked_nodes = skew_join(linked_nodes, classes, "component")
        linked_nodes = linked_nodes.select("digest", "links", "first", "class_size")
        classes_by_digest = self.nodes.join(linked_nodes, "digest", "left").selectExpr(
            "digest",
            "coalesce(first, key) AS first",
            "coalesce(class_size, copies) AS class_size",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        return skew_join(
            self.sketches.select("key", "digest"), classes_by_digest, "digest"
        )


def _with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.where("node != root").select("node", "root")
    return with_component(nodes, "node", edges, "component")


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``class_id``, ``n_links`` and ``class_size`` of every row.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts
    and duplicates of the row itself. A class is a connected component of the links, identified by
    its smallest id, which is null only if all its ids are null. Texts shorter than one shingle link
    only to texts with the same words; null and empty texts have no words, so they form one class.
    Every link is verified exactly, and link counts are not capped.
    """
    join = _Join.of(docs, similarity, id_col, text_col)
    return join.classes(join.all_links()).select(
        col("key.id").alias(id_col),
        col("first.id").alias("class_id"),
        "n_links",
        "class_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate class, unchanged.

    Classes match ``similarity_classes``, but texts in a large group are not compared once they are
    connected. Extra columns are preserved, null ids sort last, and empty input gives empty output.
    """
    join = _Join.of(docs, similarity, id_col, text_col)
    decisions = join.classes(join.connecting_links()).selectExpr(
        "key", "key = first AS kept"
    )
    return select_kept_documents(docs, document_key(id_col, text_col), decisions)
