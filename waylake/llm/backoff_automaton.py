"""A smoothed n-gram model as a weighted automaton with failure arcs.

Each state is a context, and each arc consumes a token observed after it. Any other token follows
the state's failure arc to the next shorter context, down to the empty context, which has an arc for
every token (Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical
Language Models", 2003). The full corpus model is too large for a single task, so each task builds
only the part reachable from its own block of documents.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from waylake.llm.batches import lengths_to_offsets, splitmix64

# Id of the end-of-document token, which transitions back to the start state.
END = 0

# A block is split into lanes of this many tokens, which are processed in lockstep.
_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Parameters for an interpolated model of n-grams up to ``order``, with add-one unigrams.

    A context seen ``c`` times weights its backoff context with a pseudo-count of
    ``prior * c ** growth``. This is Witten-Bell smoothing with Heaps' law in place of the number of
    distinct continuations, so all weights derive from raw counts, and there is no need to collect
    every continuation of a context.
    """

    order: int = 2
    prior: float = 40.0
    growth: float = 0.7

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError(f"out of range: {self}")


class Ngrams(NamedTuple):
    """The distinct n-grams of one order in a block.

    ``context`` and ``suffix`` are indices into the (n-1)-grams. The index one past the last
    (n-1)-gram represents the start of a document.
    """

    at: np.ndarray  # Index of the n-gram ending at each position
    key: np.ndarray  # N-gram hash, stable across blocks
    token: np.ndarray
    context: np.ndarray
    suffix: np.ndarray


def extract_block_ngrams(
    tokens: np.ndarray, token_keys: np.ndarray, order: int
) -> list[Ngrams]:
    """Extract the n-grams of concatenated documents, for each n from 1 to ``order``."""
    vocab_size = len(token_keys)
    empty_context = np.zeros(vocab_size, np.int32)
    ngrams = [
        Ngrams(
            tokens,
            token_keys,
            np.arange(vocab_size, dtype=np.int32),
            empty_context,
            empty_context,
        )
    ]
    is_document_start = np.roll(tokens, 1) == END
    for n in range(2, order + 1):
        lower_order = ngrams[-1]
        contexts = np.where(
            is_document_start, len(lower_order.key), np.roll(lower_order.at, 1)
        )
        ngram_ids, unique_ngrams = pd.factorize(
            contexts.astype(np.int64) * vocab_size + tokens
        )
        context, token = (
            part.astype(np.int32) for part in np.divmod(unique_ngrams, vocab_size)
        )
        suffix = np.zeros(len(unique_ngrams), np.int32)
        suffix[ngram_ids] = lower_order.at
        key = (
            splitmix64(np.append(lower_order.key, np.uint64(n)))[context]
            + token_keys[token]
        )
        ngrams.append(Ngrams(ngram_ids.astype(np.int32), key, token, context, suffix))
    return ngrams


class BackoffAutomaton:
    """The states and arcs reachable from a block, with log10 weights from corpus-wide counts.

    ``counts`` has one array per order in ``ngrams``. ``total`` is the number of training tokens,
    and ``types`` is the number of distinct training tokens.
    """

    def __init__(
        self,
        ngrams: list[Ngrams],
        counts: list[np.ndarray],
        total: int,
        types: int,
        smoothing: Smoothing,
    ):
        self._order = len(ngrams)
        self._vocabulary = len(ngrams[0].key)
        # State 0 is the empty context, followed by the n-grams and the start state of each order.
        state_offsets = lengths_to_offsets(
            [1, *(len(level.key) + 1 for level in ngrams[:-1])]
        )
        failure_targets = [np.zeros(1, np.int64)]
        failure_weights = [np.zeros(1)]
        arc_keys, weights, targets = [], [], []
        probability = (counts[0] + 1) / (total + types + 1)
        for n, (level, ngram_counts) in enumerate(zip(ngrams, counts), 1):
            if n > 1:
                context_counts = np.append(counts[n - 2], counts[0][END])
                prior = (
                    smoothing.prior * np.maximum(context_counts, 1) ** smoothing.growth
                )
                pseudo_counts = prior[level.context] * probability[level.suffix]
                probability = (ngram_counts + pseudo_counts) / (context_counts + prior)[
                    level.context
                ]
                backoff_states = state_offsets[n - 2] + ngrams[n - 2].suffix
                failure_targets.append(
                    np.append(backoff_states, state_offsets[n - 1] - 1)
                )
                failure_weights.append(np.log10(prior / (context_counts + prior)))
            seen_ids = np.flatnonzero((ngram_counts > 0) | (n == 1))
            if n < self._order:
                target = state_offsets[n] + seen_ids
            else:
                target = state_offsets[n - 1] + level.suffix[seen_ids]
            source = state_offsets[n - 1] + level.context[seen_ids]
            arc_keys.append(source * self._vocabulary + level.token[seen_ids])
            weights.append(np.log10(probability[seen_ids]))
            targets.append(
                np.where(level.token[seen_ids] == END, state_offsets[-1] - 1, target)
            )
        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._weight = np.concatenate(weights)
        self._target = np.concatenate(targets)
        self._failure, self._failure_weight = map(
            np.concatenate, (failure_targets, failure_weights)
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and accumulated arc weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._vocabulary + tokens[pending]
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            weights[matched] += self._weight[arcs]
            states[matched] = self._target[arcs]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
        return states, weights

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Traverse the block from left to right and return each token's log10 probability.

        A state depends only on the last ``order - 1`` tokens, so warming up each lane on that many
        preceding tokens puts it in the same state in which the previous lane ends.
        """
        warmup_steps = self._order - 1
        padded = np.pad(
            tokens, (warmup_steps, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.zeros(len(lane_starts), np.int64)
        weights = np.zeros((warmup_steps + _LANE_TOKENS, len(lane_starts)))
        for offset in range(len(weights)):
            states, weights[offset] = self.step(states, padded[lane_starts + offset])
        return weights[warmup_steps:].T.ravel()[: len(tokens)]
