"""A character n-gram language model of words, fitted on a whole corpus and stored as a table."""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from axlewatch.llm.batches import (
    TokenizedTexts,
    unflatten_bytes,
    flatten_bytes,
    slice_batches,
    split_words,
)
from axlewatch.llm.lexicon import MAX_WORD_BYTES, Lexicon
from axlewatch.llm.text import text_or_empty
from axlewatch.sources.scratch import staged

START, END = "\x02", "\x03"

# A word is common if its frequency is at least 1 in N, which also caps the lexicon at N words.
COMMON_WORD_ONE_IN = 1_000_000

# The pseudo-count given to the next lower order, and the probability of an unseen character.
_SMOOTHING = 5.0
_UNSEEN_PROBABILITY = 1e-3

_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"


def split_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, splitting on whitespace, digits and punctuation."""
    data, offsets = flatten_bytes(texts)
    words = split_words(unflatten_bytes(_LETTERS_ONLY[data], offsets, pa.string()))
    return words._replace(
        distinct=pc.utf8_lower(pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION))
    )


class CharModel(NamedTuple):
    """Counts of n-grams of up to ``order`` characters in words padded with ``START`` and ``END``.

    ``grams`` is a materialized table of every ``gram`` and its exact count ``n``. It grows with the
    corpus, so tasks only receive the subset they need. The empty gram holds the total number of
    characters, excluding ``START``. ``lexicon`` holds the common words.
    """

    grams: DataFrame
    lexicon: Lexicon
    order: int


class NgramCosts(dict):
    """A lazy cache of the negative log probability of each n-gram's last character given the rest.

    Each order is interpolated with the next lower one. ``counts`` must include every observed
    substring of the n-grams that are looked up.
    """

    def __init__(self, counts: Mapping[str, int]) -> None:
        super().__init__()
        self._count = counts.get

    def __missing__(self, gram: str) -> float:
        backoff_prob = (
            math.exp(-self[gram[1:]]) if len(gram) > 1 else _UNSEEN_PROBABILITY
        )
        gram_count = self._count(gram, 0)
        context_count = self._count(gram[:-1], 0)
        cost = self[gram] = -math.log(
            (gram_count + _SMOOTHING * backoff_prob) / (context_count + _SMOOTHING)
        )
        return cost


def fit_char_model(documents: DataFrame, order: int = 5) -> CharModel:
    """Count the character n-grams of all words in the corpus, processing each distinct word once."""
    if order < 2:
        raise ValueError("the model needs at least one character of context")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word"):
            words = batch["word"].cast(pa.string())
            counts = batch["n"].to_numpy()
            lengths_with_end = pc.utf8_length(words).to_numpy() + 1
            yield pa.record_batch({"gram": [""], "n": [counts @ lengths_with_end]})
            yield from count_ngrams(
                pc.binary_join_element_wise(START, words, END, ""), counts, order
            )

    def sum_counts_by_key(df: DataFrame, key: str) -> DataFrame:
        return staged(df.groupBy(key).agg(F.sum("n").alias("n")), f"{key}-counts")

    word_counts = documents.select(text_or_empty()).mapInArrow(
        _count_words, "word string, n long"
    )
    word_counts = sum_counts_by_key(word_counts, "word")
    gram_counts = sum_counts_by_key(
        word_counts.mapInArrow(count_partition_ngrams, "gram string, n long"), "gram"
    )
    return CharModel(gram_counts, _build_lexicon(word_counts), order)


def count_ngrams(
    strings: pa.Array, weights: np.ndarray, order: int
) -> Iterator[pa.RecordBatch]:
    """Yield each ``gram`` of 1 to ``order`` characters in ``strings`` with its weighted count ``n``."""
    data, _ = flatten_bytes(strings)
    chars = unflatten_bytes(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)), pa.string()
    )
    row_indices = np.arange(len(strings)).repeat(pc.utf8_length(strings).to_numpy())
    grams, weights = chars, weights[row_indices]
    for offset in range(min(order, len(chars))):
        if offset:
            grams = pc.binary_join_element_wise(grams[:-1], chars[offset:], "")
            weights = weights[:-1] * (row_indices[offset:] == row_indices[:-offset])
        valid_grams = pa.table({"gram": grams, "n": weights}).filter(weights > 0)
        sums = valid_grams.group_by("gram", use_threads=False).aggregate([("n", "sum")])
        yield from pa.table({"gram": sums["gram"], "n": sums["n_sum"]}).to_batches()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_alphabetic_words(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        yield pa.record_batch({"word": words.distinct, "n": counts}).filter(counts > 0)


def _build_lexicon(word_counts: DataFrame) -> Lexicon:
    (total,) = word_counts.agg(F.sum("n")).first()
    is_common = col("n") >= max(2, math.ceil((total or 0) / COMMON_WORD_ONE_IN))
    common_words = word_counts.filter(
        is_common & (octet_length("word") <= MAX_WORD_BYTES)
    ).toArrow()
    return Lexicon.of(
        common_words["word"].combine_chunks(), common_words["n"].to_numpy()
    )
