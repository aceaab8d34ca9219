"""Language identification with unigram models that marginalise over all segmentations of a text.

Each language has its own probability distribution over the pieces of a shared, fixed vocabulary.
The forward algorithm computes a text's likelihood by summing over all of its segmentations.
The probabilities are fitted by expectation maximisation (EM), with one Spark job per pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from waylake.llm.batches import (
    Segments,
    chunk_strings,
    strings_to_bytes,
    bytes_to_strings,
)
from waylake.llm.documents import WHITE_SPACE, packed, text_or_empty, unpack_rows
from waylake.llm.lattice import Lattice, PieceMatcher
from waylake.operators.frames import with_pushdown_barrier
from waylake.scratch import materialize, scratch_scope

UNDETERMINED_LANGUAGE = "und"

# Limits the model size: it is sent to every task and takes 8 bytes per (language, piece) pair.
MAX_LANGUAGES = 256

# Interpolation weights for the cross-language mean and the uniform distribution. This smoothing
# prevents a piece that is missing from a language's training sample from ruling that language out.
_POOLED_SHARE, _UNIFORM_SHARE = 0.02, 0.0001

_WHITESPACE_TO_SPACE = np.uint8(
    [ord(" ") if chr(byte) in WHITE_SPACE else byte for byte in range(256)]
)


def _segment_texts(matcher: PieceMatcher, texts: pa.Array) -> Segments:
    """Segment texts after lower-casing, prepending a space and mapping whitespace to spaces."""
    data, offsets = strings_to_bytes(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    return matcher.cut(bytes_to_strings(_WHITESPACE_TO_SPACE[data], offsets))


def _forward_log_probs(lattice: Lattice, log_probs: np.ndarray) -> np.ndarray:
    """Return, for each node, the log of the total probability of all paths that reach it."""
    log_alpha = np.zeros(lattice.size)
    edge_log_probs = log_probs[lattice.piece]
    for nodes, edges, groups in lattice.levels():
        log_alpha[nodes] = np.logaddexp.reduceat(
            log_alpha[lattice.start[edges]] + edge_log_probs[edges], groups
        )
    return log_alpha


def _expected_piece_counts(
    lattice: Lattice, log_probs: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count, weighting the lattice's strings by ``frequencies``."""
    log_alpha = _forward_log_probs(lattice, log_probs)
    edge_counts = np.exp(
        log_alpha[lattice.start] + log_probs[lattice.piece] - log_alpha[lattice.end]
    )
    node_counts = np.zeros(lattice.size)
    node_counts[lattice.final] = frequencies
    for _, edges, _ in lattice.levels(backwards=True):
        edge_counts[edges] *= node_counts[lattice.end[edges]]
        node_counts[lattice.start[edges]] += edge_counts[edges]
    return np.bincount(lattice.piece, edge_counts, len(log_probs))


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Fitted unigram models. ``log_probs`` has one row per language and one column per piece."""

    languages: tuple[str, ...]
    matcher: PieceMatcher
    log_probs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods: one row per language, then one for a uniform noise model."""
        vocab_size = self.log_probs.shape[1]
        models = [*self.log_probs, np.full(vocab_size, -np.log(vocab_size))]
        segments = _segment_texts(self.matcher, texts)
        segment_log_probs = np.zeros((len(models), len(segments.distinct)))
        for span, lattice in self.matcher.lattices(segments.distinct):
            segment_log_probs[:, span] = [
                _forward_log_probs(lattice, model)[lattice.final] for model in models
            ]
        return np.array([segments.totals(row) for row in segment_log_probs])

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_likelihoods = self.log_likelihoods(texts.filter(has_letter))
            language_ids[has_letter] = log_likelihoods[:-1].argmax(axis=0)
            max_log_likelihood = log_likelihoods[:-1].max(axis=0)
            scores[has_letter] = np.exp(
                max_log_likelihood - np.logaddexp.reduce(log_likelihoods, axis=0)
            )
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its posterior, ``score``.

        The prior is uniform over the languages and the noise model, so text in a script unseen in
        training scores near 0. Ties are broken by language name, ascending. Returns ``und`` with
        score 0 for a text that is null or has no letters, and for all texts if the model has no
        languages.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in chunk_strings(batches):
                yield self._predict(texts)

        return predict_language(text_or_empty(text))


def _training_sample(
    labelled_df: DataFrame, sample_docs: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the sorted languages and a stratified sample, with their indices in ``language``."""
    label_counts = sorted(labelled_df.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(label for label, _ in label_counts)
    language_id = (
        array_position(lit(list(languages)).cast("array<string>"), col("label")) - 1
    )
    sample_rates = lit([sample_docs / count for _, count in label_counts]).cast(
        "array<double>"
    )
    hash_fraction = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    indexed_df = labelled_df.select(language_id.cast("int").alias("language"), "text")
    return (
        languages,
        indexed_df.where(hash_fraction < get(sample_rates, "language")).distinct(),
    )


def _segment_counts(sample_df: DataFrame, matcher: PieceMatcher) -> DataFrame:
    def count_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language_id, batch in _split_by_language(batches):
            for texts in chunk_strings([batch["text"]]):
                segments = _segment_texts(matcher, texts)
                yield pa.record_batch(
                    {
                        "language": np.full(len(segments.distinct), language_id),
                        "segment": segments.distinct.cast(pa.binary()),
                        "repeats": np.bincount(segments.ids),
                    }
                )

    partial_counts_df = sample_df.mapInArrow(
        count_segments, "language long, segment binary, repeats long"
    )
    return partial_counts_df.groupBy("language", "segment").agg(
        F.sum("repeats").alias("repeats")
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language_id in batch["language"].unique():
            yield language_id.as_py(), batch.filter(
                pc.equal(batch["language"], language_id)
            )


def _run_em_step(
    segments_df: DataFrame, matcher: PieceMatcher, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one row per (language, piece) to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_probs)
        for language_id, batch in _split_by_language(batches):
            frequencies = batch["repeats"].to_numpy()
            for span, lattice in matcher.lattices(batch["segment"]):
                counts[language_id] += _expected_piece_counts(
                    lattice, log_probs[language_id], frequencies[span]
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "uses": counts.flat[flat_indices]})

    partial_counts_df = segments_df.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros_like(log_probs)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    language_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothing = (
        _POOLED_SHARE * language_probs.mean(axis=0)
        + _UNIFORM_SHARE / language_probs.shape[1]
    )
    return np.log((1 - _POOLED_SHARE - _UNIFORM_SHARE) * language_probs + smoothing)


def fit_identifier(
    docs: DataFrame,
    pieces: Sequence[bytes],
    sample_docs: int = 1000,
    passes: int = 3,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageIdentifier:
    """Fit a language identifier on the rows with a non-null label and text.

    ``sample_docs`` limits the training data: sampling by text hash selects that many documents per
    language on average, or all of them if the language has at most that many. Sampled texts are
    deduplicated. ``pieces`` must include all 256 single bytes.
    """
    matcher = PieceMatcher(pieces)
    labelled_df = docs.where(isnotnull(label_col) & isnotnull(text_col)).select(
        col(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    languages, sample_df = _training_sample(labelled_df, sample_docs)
    log_probs = np.full((len(languages), len(pieces)), -np.log(len(pieces)))
    if languages:
        with scratch_scope():
            segments_df = materialize(_segment_counts(sample_df, matcher))
            for _ in range(passes):
                log_probs = _run_em_step(segments_df, matcher, log_probs)
    return LanguageIdentifier(languages, matcher, log_probs)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, including duplicates, without a shuffle."""
    predictions_df = with_pushdown_barrier(
        packed(docs, text=col(text_col)), found=identifier.predict("text")
    )
    return unpack_rows(
        predictions_df, lang_pred=col("found.lang_pred"), score=col("found.score")
    )


def filter_by_language_score(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.65,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose text has no letters or whose language score is below ``min_score``.

    An identifier with no languages cannot score texts, so it only drops rows with no letters.
    """
    if not identifier.languages:
        return docs.where(col(text_col).rlike(r"\p{L}"))
    predictions_df = with_pushdown_barrier(
        packed(docs, text=col(text_col)), found=identifier.predict("text")
    )
    is_identified = col("found.lang_pred") != UNDETERMINED_LANGUAGE
    return unpack_rows(
        predictions_df.where(is_identified & (col("found.score") >= min_score))
    )
