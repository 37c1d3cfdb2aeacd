"""Per-task representation of the leaves of a depth-truncated, word-level suffix tree.

Every word starts a suffix, which runs to the end of its text segment and is truncated to the tree
depth. Equal suffixes share a leaf. Sorting makes the leaves under any node contiguous, so sorted
leaves represent the tree implicitly. A phrase's count is the sum of the leaf counts under its node.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlewatch.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    hash_strings,
    find_run_starts,
    split_words,
)

PACKED_SCHEMA = "group int, lang string, words string, counts binary"
TOTALS_SCHEMA = "lang string, phrase string, length int, count long"

# Characters that split a text into segments. Phrases never cross a segment boundary.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_IS_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_NORMALIZATION_TABLE = np.where(
    _IS_DELIMITER, ord(" "), list(bytes(range(256)).lower())
).astype(np.uint8)
_SUFFIX_BATCH_SIZE = 200_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Leaves(NamedTuple):
    """A batch of dictionary-encoded suffix tree leaves.

    Leaf ``i`` is the suffix ``words[paths[:, i]]``, seen ``counts[i]`` times in ``langs[lang[i]]``.
    Suffixes shorter than the tree depth are padded with empty strings.
    """

    langs: pa.Array
    words: pa.Array
    lang: np.ndarray
    paths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, depth: int) -> Iterator[Self]:
        """Yield batches of leaves, with one leaf per word of each ASCII-lowercased ``text``."""
        data, text_offsets = flatten_bytes(batch["text"])
        if not len(data):
            return
        segment_offsets = np.sort(
            np.concatenate([text_offsets, np.flatnonzero(_IS_DELIMITER[data])])
        )
        segments = split_words(
            unflatten_bytes(_NORMALIZATION_TABLE[data], segment_offsets, pa.string())
        )
        words = pa.concat_arrays([pa.array([""]), segments.distinct])
        codes = np.append(segments.codes + 1, np.zeros(depth, np.int32))
        segment_ends = segments.bounds[1:].repeat(np.diff(segments.bounds))
        langs = batch["lang"].cast(pa.string()).dictionary_encode()
        lang_ids = langs.indices.to_numpy().repeat(
            np.diff(segments.bounds[segment_offsets.searchsorted(text_offsets)])
        )

        for start in range(0, len(lang_ids), _SUFFIX_BATCH_SIZE):
            end = min(start + _SUFFIX_BATCH_SIZE, len(lang_ids))
            suffix_lengths = segment_ends[start:end] - np.arange(start, end)
            paths = np.stack(
                [
                    codes[start + k : end + k] * (suffix_lengths > k)
                    for k in range(depth)
                ]
            )
            yield cls(
                langs.dictionary,
                words,
                lang_ids[start:end],
                paths,
                np.ones_like(suffix_lengths),
            )

    @classmethod
    def unpacked(cls, packed: pa.Table, depth: int) -> Self:
        """Deserialize leaves from rows produced by :meth:`packed`."""
        words = pc.split_pattern(packed["words"].combine_chunks(), " ").flatten()
        words = words.dictionary_encode()
        langs = packed["lang"].combine_chunks().dictionary_encode()
        counts, offsets = flatten_bytes(packed["counts"].combine_chunks())
        return cls(
            langs.dictionary.cast(pa.string()),
            words.dictionary.cast(pa.string()),
            langs.indices.to_numpy().repeat(np.diff(offsets) // 8),
            words.indices.to_numpy().reshape(-1, depth).T,
            counts.view(np.int64),
        )

    def packed(self, groups: np.ndarray) -> pa.RecordBatch:
        """Serialize already merged leaves to ``PACKED_SCHEMA``, one row per group and language."""
        order = np.argsort(groups.astype(np.min_scalar_type(groups.max())), stable=True)
        starts = find_run_starts(
            (groups.astype(np.int64) * len(self.langs) + self.lang)[order]
        )
        offsets = np.append(starts, len(order))
        return pa.record_batch(
            {
                "group": groups[order[starts]].astype(np.int32),
                "lang": self.langs.take(self.lang[order[starts]]),
                "words": self._spelled(self.paths[:, order], offsets * len(self.paths)),
                "counts": unflatten_bytes(self.counts[order], offsets, pa.binary()),
            }
        )

    def merged(self) -> Self:
        """Deduplicate leaves, summing their counts, and return them in tree order."""
        key = self.lang.astype(np.int64)
        key_range = len(self.langs)
        for codes in self.paths:
            if key_range * len(self.words) >= 2**63:
                distinct_keys, key = np.unique(key, return_inverse=True)
                key_range = len(distinct_keys)
            key = key * len(self.words) + codes
            key_range = key_range * len(self.words)
        order = np.argsort(key)
        starts = find_run_starts(key[order])
        unique_idx = order[starts]
        counts = np.add.reduceat(self.counts[order], starts)
        return self._replace(
            lang=self.lang[unique_idx], paths=self.paths[:, unique_idx], counts=counts
        )

    def prefix_hashes(self) -> list[np.ndarray]:
        """Hash each leaf's language and prefix, for every prefix length starting at 1."""
        word_hashes = hash_strings(self.words)
        hashes = [hash_strings(self.langs)[self.lang]]
        for codes in self.paths:
            hashes.append((hashes[-1] + word_hashes[codes]) * _HASH_MULTIPLIER)
        return hashes[1:]

    def node_totals(self, min_counts: list[int]) -> Iterator[pa.RecordBatch]:
        """Aggregate already merged leaves into one ``TOTALS_SCHEMA`` row per tree node.

        A node of ``k`` words is omitted if its total is below ``min_counts[k]``. The root is the
        empty phrase and holds the word count of its language.
        """
        is_word = pc.binary_length(self.words).to_numpy() > 0
        is_node_start = np.append(True, self.lang[1:] != self.lang[:-1])
        for length, min_count in enumerate(min_counts):
            prefixes = self.paths[:length]
            is_node_start[1:] |= (prefixes[-1:, 1:] != prefixes[-1:, :-1]).any(axis=0)
            nodes = np.flatnonzero(is_node_start)
            totals = np.add.reduceat(self.counts, nodes)
            keep_mask = (totals >= min_count) & is_word[prefixes[-1:, nodes]].all(
                axis=0
            )
            nodes = nodes[keep_mask]
            yield pa.record_batch(
                {
                    "lang": self.langs.take(self.lang[nodes]),
                    "phrase": self._spelled(
                        prefixes[:, nodes], np.arange(len(nodes) + 1) * length
                    ),
                    "length": np.full(len(nodes), length, np.int32),
                    "count": totals[keep_mask],
                }
            )

    def _spelled(self, paths: np.ndarray, offsets: np.ndarray) -> pa.Array:
        words = self.words.take(paths.T.ravel())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), words), " "
        )
