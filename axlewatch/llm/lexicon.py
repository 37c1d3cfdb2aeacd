"""A lexicon of frequent corpus words, used to detect words split across several tokens."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlewatch.llm.batches import flatten_bytes

MAX_WORD_BYTES = 48

_MAX_PIECES = 4
_PREFILTER_BITS = 22
_POWERS = np.cumprod(np.full(MAX_WORD_BYTES + 1, 0x9E3779B97F4A7C15, np.uint64))
_SHIFTS = np.append(np.uint64(1), _POWERS)


def _polynomial_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and shift. Concatenated words hash to ``first + shift * second``."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets)
    terms = data * _POWERS[np.arange(len(data)) - offsets[:-1].repeat(lengths)]
    return np.diff(np.append(np.uint64(0), np.cumsum(terms))[offsets]), _SHIFTS[lengths]


class Lexicon(NamedTuple):
    """Sorted word ``hashes``, their frequencies (``uses``) and a bitmap prefilter (``sieve``)."""

    hashes: np.ndarray
    uses: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, counts: np.ndarray) -> Self:
        hashes = _polynomial_hashes(words)[0] if len(words) else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> np.uint64(64 - _PREFILTER_BITS)] = True
        return cls(hashes[order], counts[order], prefilter)

    def continuations(
        self, tokens: pa.Array, token_ids: np.ndarray, can_merge: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the entries in ``tokens[token_ids]`` that may continue the previous one.

        A short run of tokens qualifies if ``can_merge`` is set for all but the first, and their
        concatenation is a word more frequent than at least one of the tokens.
        """
        is_short = pc.less_equal(pc.binary_length(tokens), MAX_WORD_BYTES)
        hashes, shifts = _polynomial_hashes(pc.if_else(is_short, tokens, " "))
        counts = self._uses_of(hashes)[token_ids]
        hashes = hashes[token_ids]
        shifts = shifts[token_ids]
        is_continuation = np.zeros(len(token_ids), bool)
        merged_hashes = hashes
        for offset in range(1, min(_MAX_PIECES, len(token_ids))):
            merged_hashes = hashes[:-offset] + shifts[:-offset] * merged_hashes[1:]
            merged_counts = self._uses_of(merged_hashes)
            starts = np.flatnonzero(merged_counts)
            positions = starts + np.arange(offset + 1)[:, None]
            is_split_word = can_merge[positions[1:]].all(axis=0) & (
                merged_counts[starts] > counts[positions].min(axis=0)
            )
            is_continuation[positions[1:, is_split_word]] = True
        return is_continuation

    def _uses_of(self, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            self.sieve[(hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)]
        )
        positions = np.minimum(
            self.hashes.searchsorted(hashes[candidates]), len(self.hashes) - 1
        )
        counts = np.zeros(len(hashes), np.int64)
        counts[candidates] = self.uses[positions] * (
            self.hashes[positions] == hashes[candidates]
        )
        return counts
