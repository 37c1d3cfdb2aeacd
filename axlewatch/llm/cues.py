"""A noisy-OR classifier: each feature has an independent probability of making a text toxic.

A feature (cue) marks the presence or repetition of a word or word prefix. Scores are not normalised
by text length, and words that merely co-occur with insults are explained away.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from axlewatch.llm.batches import as_list, hash_strings, find_run_starts, mix64
from axlewatch.llm.char_model import split_alphabetic_words

_SHORTEST_STEM, _LONGEST_STEM = 4, 8


def extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and features, limited to the sorted ``vocabulary`` if given.

    A feature is a 64-bit hash whose lowest bit flags that the word or stem occurs more than once.
    """
    words = split_alphabetic_words(texts)
    terms = _hash_words_and_stems(words.distinct)
    is_used = (
        terms != 0
        if vocabulary is None
        else _isin_sorted(terms, np.sort(vocabulary & ~1))
    )
    unique_hashes, term_ids = np.unique(terms[is_used], return_inverse=True)
    terms[is_used] = term_ids

    positions = np.flatnonzero(is_used.any(axis=1)[words.codes])
    codes = words.codes[positions]
    row_indices = words.bounds.searchsorted(positions, "right") - 1
    packed_pairs = np.sort((row_indices[:, None] << 32 | terms[codes])[is_used[codes]])
    run_starts = find_run_starts(packed_pairs)
    is_repeated = np.diff(run_starts, append=len(packed_pairs)) > 1
    row_indices = packed_pairs[run_starts] >> 32
    features = unique_hashes[packed_pairs[run_starts] & 0xFFFFFFFF]
    row_indices = np.append(row_indices, row_indices[is_repeated])
    features = np.append(features, features[is_repeated] | 1)
    selection = (
        slice(None) if vocabulary is None else _isin_sorted(features, vocabulary)
    )
    return row_indices[selection], features[selection]


def _hash_words_and_stems(words: pa.Array) -> np.ndarray:
    """Return one row per word with its hash and its stem hashes, using 0 where the word is too short."""
    chars = (
        np.array(as_list(words), f"<U{_LONGEST_STEM}")
        .view("<u4")
        .reshape(-1, _LONGEST_STEM)
    )
    stem_hash = np.zeros(len(words), np.uint64)
    hashes = [hash_strings(words)]
    for length, char in enumerate(chars.T, start=1):
        stem_hash = mix64(stem_hash + char)
        if length >= _SHORTEST_STEM:
            hashes.append(stem_hash * (char > 0))
    return np.column_stack(hashes).view(np.int64) & ~1


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.append(sorted_values, 1)[sorted_values.searchsorted(values)] == values


class NoisyOr(NamedTuple):
    """A fitted model: sorted feature hashes (``cues``) and their probabilities (``chances``).

    ``background`` is the leak probability, i.e. that of a text with no features being toxic.
    """

    cues: np.ndarray
    chances: np.ndarray
    background: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        row_indices, features = extract_features(texts, self.cues)
        probabilities = self.chances[self.cues.searchsorted(features)]
        log_prob_clean = np.bincount(
            row_indices, np.log1p(-probabilities), len(texts)
        ) + np.log1p(-self.background)
        return -np.expm1(log_prob_clean)
