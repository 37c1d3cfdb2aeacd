"""Helpers for processing Arrow batches of text in Python workers."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Intermediate arrays are tens of times larger than the input text, so limit the bytes per slice.
_SLICE_BYTES = 2 * 1024 * 1024


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct.take(codes[bounds[i]:bounds[i + 1]])``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class _CloudpickleWrapper(NamedTuple):
    content: object

    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.content),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Each worker deserialises it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with a few megabytes of ``column`` each."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)
    # Workers are reused, and Arrow's pool would otherwise retain freed memory that later tasks need.
    pa.default_memory_pool().release_unused()


def as_list(values: pa.Array) -> list:
    """Convert strings or bytes to a list, avoiding the Arrow scalars that ``to_pylist`` creates."""
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    is_large = values.type in (pa.large_binary(), pa.large_string())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Invert :func:`flatten_bytes`. ``data`` may have any fixed-width dtype."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(strings.cast(pa.binary()))), np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
