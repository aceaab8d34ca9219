"""Byte-pair merges compiled into a finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. A nondeterministic transducer can therefore read bytes, guess each token boundary, and
validate the token against the previous one. ``Transducer`` determinises that machine lazily: a
state is the set of active hypotheses, and a token is emitted as soon as all of them agree on it.
The required lookahead is bounded by the vocabulary alone (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023).
"""

import marshal
import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from waylake.llm.batches import gather_runs, strings_to_bytes

# Sentinel input symbol that marks the end of a string.
_END_SYMBOL = 256

# A candidate tokenization: completed tokens not yet emitted, and the prefix of the next token.
Hypothesis = tuple[tuple[int, ...], bytes]
_START_STATE: tuple[Hypothesis, ...] = (((), b""),)

# States are serialised to bytes, which use far less memory than nested tuples. This marshal
# version has no back references, so equal hypotheses serialise to equal bytes.
_MARSHAL_VERSION = 2

_NEW_STATE = array("i", [0] * (_END_SYMBOL // 16 + 1))
_NEW_ROW = array("i", [0] * 16)


class MergeTable:
    """BPE merge rules derived from a rank table whose first 256 ranks are the single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(ranks.get(bytes([byte]), 256) > 255 for byte in range(256)):
            raise ValueError("the first 256 ranks must be the single bytes")
        self.ranks = dict(ranks)
        self.prefixes = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for token in sorted(ranks, key=ranks.get)[256:]:
            pair = self._split(token)
            self._parts[ranks[token]], self._merged[pair] = pair, ranks[token]

    def _split(self, token: bytes) -> tuple[int, int]:
        """Return the pair of ids that ``token`` encodes to under the merges compiled so far."""
        rank = self.ranks[token]
        for i in range(1, len(token)):
            pair = self.ranks.get(token[:i], rank), self.ranks.get(token[i:], rank)
            if max(pair) < rank and self.may_follow(*pair):
                return pair
        raise ValueError(f"no merge of two earlier tokens makes {token!r}")

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly that pair.

        Undoes their merges in reverse order, looking for a merge across the token boundary that
        would have applied earlier. For merges of equal rank, the leftmost applies first.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


def _advance(
    merges: MergeTable, hypotheses: tuple[Hypothesis, ...], symbol: int
) -> tuple[tuple[int, ...], tuple[Hypothesis, ...]]:
    """Consume one symbol and return the tokens to emit and the hypotheses that remain active."""
    if symbol == _END_SYMBOL:
        return hypotheses[-1][0], _START_STATE
    byte = symbol.to_bytes()
    active = []
    completed = ()
    for tokens, prefix in hypotheses:
        prefix += byte
        if prefix in merges.prefixes:
            active.append((tokens, prefix))
        if not completed and (token := merges.ranks.get(prefix)) is not None:
            if not tokens or merges.may_follow(tokens[-1], token):
                completed = (*tokens, token)
    n_common = len(completed)
    for tokens, _ in active:
        while tokens[:n_common] != completed[:n_common]:
            n_common -= 1
    # Exactly one hypothesis completes a token here. Store it last, to emit if the input ends.
    active.append((completed, b""))
    return completed[:n_common], tuple(
        [(tokens[n_common:], prefix) for tokens, prefix in active]
    )


class Transducer:
    """Encodes a batch of strings in lockstep, building and caching arcs on first use.

    The cache is cleared between batches once it exceeds ``max_arcs``. A symbol's high bits select
    one of the state's rows, and its low four bits select an arc in that row. Row 0 and arc 0 are
    sentinels for entries not built yet.
    """

    def __init__(self, merges: MergeTable, max_arcs: int = 300_000):
        self._merges, self._max_arcs = merges, max_arcs
        self._forget()

    def _forget(self) -> None:
        self._guesses: list[bytes] = []
        self._state_of: dict[bytes, int] = {}
        self._row_of, self._rows = array("i"), _NEW_ROW[:]
        self._target, self._emitted_offsets = array("i", [0]), array("i", [0, 0])
        self._emitted = array("i")
        self._state(_START_STATE)

    @property
    def arc_count(self) -> int:
        return len(self._target) - 1

    def _state(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        serialised = marshal.dumps(hypotheses, _MARSHAL_VERSION)
        state = self._state_of.setdefault(serialised, len(self._guesses))
        if state == len(self._guesses):
            self._guesses.append(serialised)
            self._row_of += _NEW_STATE
        return state

    def _build_arc(self, state: int, symbol: int) -> None:
        emitted, hypotheses = _advance(
            self._merges, marshal.loads(self._guesses[state]), symbol
        )
        slot = state * len(_NEW_STATE) + (symbol >> 4)
        if not self._row_of[slot]:
            self._row_of[slot] = len(self._rows)
            self._rows += _NEW_ROW
        self._rows[self._row_of[slot] + (symbol & 15)] = len(self._target)
        self._target.append(self._state(hypotheses))
        self._emitted.extend(emitted)
        self._emitted_offsets.append(len(self._emitted))

    def _arcs(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        row_offsets = np.asarray(self._row_of)[
            states * len(_NEW_STATE) + (symbols >> 4)
        ]
        arcs = np.asarray(self._rows)[row_offsets + (symbols & 15)]
        if arcs.all():
            return arcs
        for missing in set(
            zip(states[arcs == 0].tolist(), symbols[arcs == 0].tolist())
        ):
            self._build_arc(*missing)
        return self._arcs(states, symbols)

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all strings and the offsets of each string's ids."""
        if self.arc_count > self._max_arcs:
            self._forget()
        data, offsets = strings_to_bytes(strings)
        symbols = np.insert(data.astype(np.int32), offsets[1:], _END_SYMBOL)
        offsets = offsets + np.arange(len(offsets))
        path = np.zeros(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.zeros(len(strings), np.int32)
        while len(positions):
            current_symbols = symbols[positions]
            arcs = path[positions] = self._arcs(states, current_symbols)
            is_active = current_symbols != _END_SYMBOL
            positions = positions[is_active] + 1
            states = np.asarray(self._target)[arcs[is_active]]
        ids, id_offsets = gather_runs(
            np.array(self._emitted), np.array(self._emitted_offsets), path
        )
        return ids, id_offsets[offsets]
