"""Count unigram tokenizer tokens with a Viterbi search, without materializing the tokens."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, octet_length, replace, when

from waylake.llm.batches import chunk_strings
from waylake.llm.documents import text_or_empty
from waylake.llm.lattice import Lattice, PieceMatcher
from waylake.llm.tokenizer_files import SPACE_MARK

# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation of a text.

    Follows unigram tokenizer rules. Ties between paths to a position go to the path whose last
    piece starts earliest. An out-of-vocabulary character incurs the unknown penalty once and falls
    back to one token per byte.
    """

    def __init__(self, piece_scores: Mapping[str, float]):
        unk_score = min(piece_scores.values()) - _UNKNOWN_PENALTY
        vocab = {
            bytes([byte]): (0.0 if byte >> 6 == 0b10 else unk_score, 1)
            for byte in range(256)
        }
        vocab[b" "] = unk_score, len(SPACE_MARK.encode())
        for piece, score in piece_scores.items():
            vocab[piece.replace(SPACE_MARK, " ").encode()] = score, 1
        self._matcher = PieceMatcher(list(vocab))
        self._scores, self._tokens = map(np.array, zip(*vocab.values()))

    def _best_counts(self, lattice: Lattice) -> np.ndarray:
        best = np.zeros(lattice.size)
        counts = np.zeros(lattice.size, np.int64)
        for nodes, edges, group_offsets in lattice.levels():
            start = lattice.start[edges]
            piece = lattice.piece[edges]
            scores = best[start] + self._scores[piece]
            best[nodes] = np.maximum.reduceat(scores, group_offsets)
            tied = np.where(
                scores == best[lattice.end[edges]], np.arange(len(start)), len(start)
            )
            best_edge = np.minimum.reduceat(tied, group_offsets)
            counts[nodes] = counts[start[best_edge]] + self._tokens[piece[best_edge]]
        return counts[lattice.final]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count. Texts must use plain spaces instead of ``SPACE_MARK``."""
        segments = self._matcher.cut(texts)
        counts = np.zeros(len(segments.distinct), np.int64)
        for span, lattice in self._matcher.lattices(segments.distinct):
            counts[span] = self._best_counts(lattice)
        return segments.totals(counts)


def count_tokens(text: Column | str, piece_scores: Mapping[str, float]) -> Column:
    """Count the tokens in each full text, excluding special tokens. Requires no shuffle.

    As in SentencePiece, a leading space is prepended. Null and empty texts have zero tokens. Rows
    are counted independently, regardless of their ids or any duplicates.
    """
    counter = UnigramCounter(piece_scores)

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_strings(batches):
            yield pa.array(counter.count(texts))

    prefixed = concat(lit(" "), replace(text_or_empty(text), lit(SPACE_MARK), lit(" ")))
    return token_count(when(octet_length(text) > 0, prefixed).otherwise(""))
