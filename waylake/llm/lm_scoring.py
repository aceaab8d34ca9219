"""Document scoring with an n-gram language model trained on the corpus itself.

Nothing is sampled, pruned, collected or broadcast. Documents are tokenised into *blocks*. Each
block's distinct n-grams and local training counts are partitioned by hash into *shards*. The shards
aggregate the counts and return the global totals, from which each block builds its part of the
backoff automaton. A block emits each n-gram only once, regardless of its frequency, so frequent
n-grams do not cause skew.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from waylake.llm.backoff_automaton import (
    END,
    BackoffAutomaton,
    Ngrams,
    Smoothing,
    extract_block_ngrams,
)
from waylake.llm.batches import (
    MAX_CHUNK_BYTES,
    hash_strings,
    lengths_to_offsets,
    pack_integers,
    chunk_slices,
    split_words,
    unpack_integers,
)
from waylake.llm.documents import text_or_empty
from waylake.operators.frames import shuffle_partitions, spread
from waylake.scratch import materialize_with_metrics
from waylake.settings import IntSetting

# Bytes of text per block and n-grams per shard. Neither setting affects the result.
BLOCK_BYTES = IntSetting("spark.waylake.llm.blockBytes", MAX_CHUNK_BYTES)
SHARD_GRAMS = IntSetting("spark.waylake.llm.shardGrams", 2_000_000)

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def _tokenise_blocks(df: DataFrame, id_type: str) -> DataFrame:
    """Tokenise documents into blocks, each with document ids and token indices into ``words``."""
    block_bytes = BLOCK_BYTES.get(df.sparkSession)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in chunk_slices(
                pc.binary_length(batch["text"]).to_numpy() + 1, block_bytes
            ):
                docs = batch[span]
                words = split_words(pc.ascii_lower(docs["text"]))
                tokens = np.insert(words.ids + 1, words.offsets[1:], END)
                is_training = docs["trained"].to_numpy(zero_copy_only=False)
                # Words are never empty, so the empty string can represent the end token.
                vocabulary = pa.concat_arrays(
                    [pa.array([""], words.distinct.type), words.distinct]
                )
                yield pa.record_batch(
                    {
                        "ids": pa.ListArray.from_arrays([0, len(docs)], docs["id"]),
                        "trained": [is_training],
                        "size": [len(tokens)],
                        "train_size": [(np.diff(words.offsets)[is_training] + 1).sum()],
                        "tokens": [pack_integers(tokens)],
                        "words": [hash_strings(vocabulary).tobytes()],
                    }
                )

    schema = (
        f"ids array<{id_type}>, trained array<boolean>, "
        "size long, train_size long, tokens binary, words binary"
    )
    return df.mapInArrow(tokenise, schema).withColumn(
        "block", monotonically_increasing_id()
    )


@dataclass(frozen=True, eq=False)
class _Block:
    """A deserialised block of tokenised documents."""

    trained: np.ndarray
    lengths: np.ndarray
    grams: list[Ngrams]

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch, order: int) -> "_Block":
        tokens = unpack_integers(row["tokens"][0].as_py()).astype(np.int32)
        return cls(
            row["trained"][0].values.to_numpy(zero_copy_only=False),
            np.diff(np.flatnonzero(tokens == END), prepend=-1),
            extract_block_ngrams(
                tokens, np.frombuffer(row["words"][0].as_py(), np.uint64), order
            ),
        )

    def keys(self) -> np.ndarray:
        """Return all n-gram keys, lowest order first. The lowest bit is set only for unigrams."""
        unigrams, *higher_orders = self.grams
        return np.concatenate(
            [unigrams.key | 1, *(ngrams.key >> 1 << 1 for ngrams in higher_orders)]
        )

    def training_counts(self) -> np.ndarray:
        train_mask = np.repeat(self.trained, self.lengths)
        return np.concatenate(
            [
                np.bincount(ngrams.at[train_mask], minlength=len(ngrams.key))
                for ngrams in self.grams
            ]
        )


def _build_count_requests(
    blocks_df: DataFrame, order: int, num_shards: int
) -> DataFrame:
    """Range-partition each block's sorted n-gram keys and counts into one row per target shard."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            block = _Block.of(row, order)
            keys = block.keys()
            sort_indices = np.argsort(keys)
            keys, counts = keys[sort_indices], block.training_counts()[sort_indices]
            shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
            starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            spans = list(
                itertools.starmap(slice, itertools.pairwise([*starts, len(keys)]))
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts],
                    "block": pa.repeat(row["block"][0], len(spans)),
                    "gaps": [
                        pack_integers(np.diff(keys[span], prepend=np.uint64(0)))
                        for span in spans
                    ],
                    "counts": [pack_integers(counts[span]) for span in spans],
                }
            )

    projected_df = blocks_df.select("block", "trained", "tokens", "words")
    return projected_df.mapInArrow(
        build_requests, "shard long, block long, gaps binary, counts binary"
    )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Replace a shard's per-block counts with global totals.

    ``types`` is the shard's number of distinct training unigrams in the first row and 0 elsewhere.
    """
    keys = [np.cumsum(unpack_integers(deltas.as_py())) for deltas in requests["gaps"]]
    counts = np.concatenate(
        [unpack_integers(blob.as_py()) for blob in requests["counts"]]
    )
    codes, distinct_keys = pd.factorize(np.concatenate(keys))
    totals = np.zeros(len(distinct_keys), np.uint64)
    np.add.at(totals, codes, counts)
    responses = np.split(
        totals[codes],
        lengths_to_offsets([len(block_keys) for block_keys in keys])[1:-1],
    )
    vocab_size = np.count_nonzero(totals[distinct_keys & 1 == 1])
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": [pack_integers(response) for response in responses],
            "types": [vocab_size] + [0] * (len(responses) - 1),
        }
    )


def _score_block(
    row: pa.Table,
    responses: pa.Table,
    train_tokens: int,
    vocab_size: int,
    smoothing: Smoothing,
):
    block = _Block.of(row, smoothing.order)
    blobs = responses.sort_by("shard")["counts"]
    counts_in_key_order = np.concatenate(
        [unpack_integers(blob.as_py()) for blob in blobs]
    )
    counts = np.zeros(len(counts_in_key_order))
    counts[np.argsort(block.keys())] = counts_in_key_order
    counts = np.split(
        counts, lengths_to_offsets([len(ngrams.key) for ngrams in block.grams])[1:-1]
    )
    automaton = BackoffAutomaton(
        block.grams, counts, train_tokens, vocab_size, smoothing
    )

    tokens = block.grams[0].at
    starts = lengths_to_offsets(block.lengths)[:-1]
    unigram_log_probs = np.log10((counts[0] + 1) / (train_tokens + vocab_size + 1))
    return pa.table(
        {
            "id": row["ids"][0].values,
            "trained": block.trained,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat((counts[0] > 0)[tokens], starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), train_tokens),
            "base_score": np.add.reduceat(unigram_log_probs[tokens], starts),
            "score": np.add.reduceat(automaton.log_probabilities(tokens), starts),
        }
    )


def score_documents(
    docs: DataFrame,
    train_on: Column,
    smoothing: Smoothing = Smoothing(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where ``train_on`` is true (null counts as false) and score every row.

    A text's tokens are its words, with A to Z lower-cased, followed by an end token; a null or
    empty text has only the end token. The result has the id, ``trained`` (whether the row was used
    for training), ``n_tokens``, ``n_known`` (how many of those were seen in training),
    ``train_tokens`` (the size of the training set), and two log10 probabilities: ``base_score``
    under the unigram model and ``score`` under the full model.

    Duplicate rows are each counted and scored. With no training rows, all scores are 0. To score
    against another corpus, union it with the input and train only on its rows. N-grams are
    identified by 63-bit hashes.
    """
    spark = docs.sparkSession
    id_type = docs.select(id_col).dtypes[0][1]
    input_df = docs.select(
        col(id_col).alias("id"),
        coalesce(train_on, lit(False)).alias("trained"),
        text_or_empty(text_col).alias("text"),
    )
    blocks_df, corpus_metrics = materialize_with_metrics(
        _tokenise_blocks(input_df, id_type),
        size=zeroifnull(F.sum("size")),
        total=zeroifnull(F.sum("train_size")),
    )
    min_shards = math.ceil(
        corpus_metrics["size"] * smoothing.order / SHARD_GRAMS.get(spark)
    )
    requests_df = _build_count_requests(
        blocks_df, smoothing.order, max(min_shards, shuffle_partitions(spark))
    )
    responses_df, model_metrics = materialize_with_metrics(
        requests_df.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, "shard long, block long, counts binary, types long"
        ),
        types=zeroifnull(F.sum("types")),
    )

    def score_cogroup(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(
            block, responses, corpus_metrics["total"], model_metrics["types"], smoothing
        )

    left, right = (
        spread(df, "block").groupBy("block") for df in (blocks_df, responses_df)
    )
    scores_df = left.cogroup(right).applyInArrow(
        score_cogroup, f"id {id_type}, trained boolean, {_SCORES_SCHEMA}"
    )
    return scores_df.withColumnRenamed("id", id_col)
