"""Distributed word deobfuscation, using a model that does not have to fit on one machine.

A scan extracts the *candidate* words of each text: those with more than one possible decoding.
Candidates are deduplicated and hashed into buckets (the ``lot`` column). Each bucket lists the
n-grams its lattices need, looks up their counts with a join, and is decoded once. Only the words
that change are joined back to their texts.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from axlewatch.llm.batches import (
    TokenizedTexts,
    as_list,
    broadcast_model,
    unflatten_bytes,
    flatten_bytes,
    slice_batches,
    split_words,
)
from axlewatch.llm.char_model import CharModel, NgramCosts, count_ngrams
from axlewatch.llm.deobfuscation import LEETSPEAK, NoisyChannel, WordDecoder
from axlewatch.llm.joins import broadcast_if_small
from axlewatch.llm.lexicon import Lexicon
from axlewatch.llm.text import text_hash, text_or_empty
from axlewatch.sources.scratch import staged, compute_and_stage

_OPENING, _CLOSING = "\"'([", "]\"').,;:?!"
# Captures a word without surrounding punctuation, keeping one mark per side that may be a letter.
_WORD_CORE_PATTERN = rf"(?s)^[{_OPENING}]*?(?P<core>\(?(?:[^{_OPENING}].*)?[^{_CLOSING}]!?)[{_CLOSING}]*$"
_REPEATABLE_LETTERS = string.ascii_lowercase + "áäéèêíñóöúü"
# Matches words with a repeated letter or an inner or adjacent symbol. Others are left unchanged.
_OBFUSCATION_PATTERN = "|".join(
    [
        *(letter * 2 for letter in _REPEATABLE_LETTERS),
        *(r"\pL\PL+\pL", r" \pL", r"\pL "),
        f"[{''.join(LEETSPEAK)}]",
    ]
)
_LEETSPEAK_TABLE = np.array(
    [ord(LEETSPEAK.get(chr(b), chr(b))[0]) for b in range(256)], np.uint8
)
_LOT_BYTES = 256 * 1024


def find_corrections(
    documents: DataFrame, model: CharModel, channel: NoisyChannel = NoisyChannel()
) -> DataFrame:
    """Return a staged table of ``doc_id``, ``text_hash`` and ``corrections`` for affected texts.

    Each correction holds a word index in the text (``place``), the original string starting at
    that word (``written``), and its replacement (``meant``).
    """

    def build_corrections() -> DataFrame:
        candidates = _extract_candidates(documents, model.lexicon)
        replacements = _decode_candidates(
            staged(candidates.select("written").distinct(), "words"), model, channel
        )
        return (
            candidates.join(
                broadcast_if_small(staged(replacements, "changes")), "written"
            )
            .groupBy("doc_id", "text_hash")
            .agg(collect_set(struct("place", "written", "meant")).alias("corrections"))
        )

    return compute_and_stage(documents.sparkSession, build_corrections, "corrections")


def with_corrections(texts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Left-join ``corrections`` onto rows with a ``doc_id`` and a :func:`text_or_empty` column."""
    lookup_df = broadcast_if_small(
        corrections.toDF("listed_id", "listed_hash", "corrections")
    )
    join_condition = col("doc_id").eqNullSafe(col("listed_id")) & (
        text_hash() == col("listed_hash")
    )
    return texts.join(lookup_df, join_condition, "left").drop(
        "listed_id", "listed_hash"
    )


def apply_corrections(batch: pa.RecordBatch) -> pa.Array:
    """Return each ``text`` lowercased and single-spaced, with its ``corrections`` applied."""
    words = _split_lowercase_words(batch["text"])
    row_indices = batch["corrections"].value_parent_indices().to_numpy()
    codes, replacements = words.codes.copy(), []
    for row_idx, correction in zip(
        row_indices, batch["corrections"].flatten().to_pylist(), strict=True
    ):
        start = words.bounds[row_idx] + correction["place"]
        span_codes = codes[start : start + correction["written"].count(" ") + 1]
        original = " ".join(words.distinct[code].as_py() for code in span_codes)
        span_codes[0], span_codes[1:] = len(words.distinct) + len(replacements), -1
        replacements.append(
            original.replace(correction["written"], correction["meant"], 1)
        )
    removed_positions = np.flatnonzero(codes < 0)
    vocabulary = pa.concat_arrays([words.distinct, pa.array(replacements, pa.string())])
    offsets = words.bounds - removed_positions.searchsorted(words.bounds)
    return _join_words(vocabulary.take(np.delete(codes, removed_positions)), offsets)


def find_correction_candidates(texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    """Return each text's words and fragment runs to decode, as ``(place, written)`` structs."""
    words = _split_lowercase_words(texts)
    stripped = pc.ascii_rtrim(pc.ascii_ltrim(words.distinct, _OPENING), _CLOSING)
    is_continuation = _find_continuations(words, stripped, lexicon)
    run_positions = np.flatnonzero(is_continuation[:-1] | is_continuation[1:])
    run_starts = np.flatnonzero(~is_continuation[run_positions])
    runs = _join_words(
        words.distinct.take(words.codes[run_positions]),
        np.append(run_starts, len(run_positions)),
    )

    terms = pa.concat_arrays(
        [pc.if_else(pc.equal(stripped, ""), "", words.distinct), runs]
    )
    matched_terms = np.flatnonzero(
        pc.match_substring_regex(terms, _OBFUSCATION_PATTERN)
    )
    cores = pc.struct_field(
        pc.extract_regex(terms.take(matched_terms), _WORD_CORE_PATTERN), "core"
    ).fill_null("")
    matched_cores = np.flatnonzero(
        pc.match_substring_regex(cores, _OBFUSCATION_PATTERN)
    )
    term_to_core = np.full(len(terms), -1, np.int32)
    term_to_core[matched_terms[matched_cores]] = matched_cores

    core_indices = term_to_core[words.codes]
    core_indices[run_positions] = -1
    core_indices[run_positions[run_starts]] = term_to_core[len(words.distinct) :]
    positions = np.flatnonzero(core_indices >= 0)
    offsets = positions.searchsorted(words.bounds)
    positions_in_text = (positions - words.bounds[:-1].repeat(np.diff(offsets))).astype(
        np.int32
    )
    candidates = pa.StructArray.from_arrays(
        [positions_in_text, cores.take(core_indices[positions])], ["place", "written"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), candidates)


def _split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    return words._replace(distinct=pc.utf8_lower(words.distinct))


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), words), " "
    )


def _find_continuations(
    words: TokenizedTexts, stripped: pa.Array, lexicon: Lexicon
) -> np.ndarray:
    """Flag tokens that may continue the previous one, as spaced-out letters or word fragments.

    The mask has one entry per token, plus a trailing ``False``.
    """

    def match_adjacent(previous_mask: pa.Array, current_mask: pa.Array) -> np.ndarray:
        matches = np.zeros(len(words.codes) + 1, bool)
        matches[1:-1] = (
            np.asarray(previous_mask)[words.codes[:-1]]
            & np.asarray(current_mask)[words.codes[1:]]
        )
        matches[words.bounds] = False
        return matches

    is_single_char = pc.less_equal(pc.utf8_length(stripped), 1)
    is_spaced = match_adjacent(is_single_char, is_single_char)
    # A spaced-out word needs at least three consecutive single characters.
    is_spaced[1:-1] &= is_spaced[:-2] | is_spaced[2:]

    has_letter = pc.match_substring_regex(stripped, r"\pL")
    no_trailing_punct = pc.equal(pc.ascii_ltrim(words.distinct, _OPENING), stripped)
    no_leading_punct = pc.equal(pc.ascii_rtrim(words.distinct, _CLOSING), stripped)
    may_continue = match_adjacent(
        pc.and_(has_letter, no_trailing_punct), pc.and_(has_letter, no_leading_punct)
    )
    may_continue[1:-1] &= ~(is_spaced[:-2] | is_spaced[1:-1] | is_spaced[2:])
    data, offsets = flatten_bytes(stripped)
    fragments = unflatten_bytes(_LEETSPEAK_TABLE[data], offsets, pa.string())
    return is_spaced | np.append(
        lexicon.continuations(fragments, words.codes, may_continue), False
    )


def _extract_candidates(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = broadcast_model(documents.sparkSession, lexicon)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.set_column(
                2,
                "doubts",
                find_correction_candidates(batch["text"], broadcast_lexicon.value),
            )

    texts = documents.select("doc_id", text_or_empty())
    keyed_df = texts.select("doc_id", text_hash().alias("text_hash"), "text")
    candidate_schema = StructType.fromDDL(
        "doubts array<struct<place int, written string>>"
    )
    candidates = staged(
        keyed_df.mapInArrow(
            scan_partition, StructType([*keyed_df.schema[:2], *candidate_schema])
        ),
        "doubts",
    )
    broadcast_lexicon.destroy()
    return candidates.select("doc_id", "text_hash", inline("doubts"))


def _decode_candidates(
    words: DataFrame, model: CharModel, channel: NoisyChannel
) -> DataFrame:
    """Decode the staged words and return ``written`` and ``meant`` for those that change."""
    decoder = WordDecoder(model.order, channel)

    def list_required_ngrams(bucket: pa.Table) -> pa.Table:
        substrings = set()
        for word in as_list(bucket["written"].combine_chunks()):
            substrings.update(decoder.stretches(word))
        substring_array = pa.array(substrings, pa.string())
        ngrams = [
            batch["gram"]
            for batch in count_ngrams(
                substring_array, np.ones(len(substring_array)), decoder.order
            )
        ]
        ngrams = pa.concat_arrays([pa.array([""]), *ngrams])
        return pa.table(
            {"lot": pa.repeat(bucket["lot"][0], len(ngrams)), "gram": ngrams}
        )

    def decode_bucket(bucket: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        ngrams, counts = (
            as_list(ngram_counts[name].combine_chunks()) for name in ("gram", "n")
        )
        costs = NgramCosts(dict(zip(ngrams, counts, strict=True)))
        original = bucket["written"].combine_chunks()
        decoded = pa.array(
            [decoder.cheapest(word, costs) for word in as_list(original)], original.type
        )
        return pa.table({"written": original, "meant": decoded}).filter(
            pc.not_equal(original, decoded)
        )

    (total_bytes,) = words.agg(F.sum(octet_length("written"))).first()
    num_buckets = math.ceil((total_bytes or 1) / _LOT_BYTES)

    def group_by_bucket(df: DataFrame):
        return df.toDF(*df.columns).repartition(num_buckets, "lot").groupBy("lot")

    bucketed_df = words.withColumn("lot", pmod(xxhash64("written"), lit(num_buckets)))
    required_ngrams = group_by_bucket(bucketed_df).applyInArrow(
        list_required_ngrams, "lot long, gram string"
    )
    counts_df = required_ngrams.join(broadcast_if_small(model.grams), "gram")
    return (
        group_by_bucket(bucketed_df)
        .cogroup(group_by_bucket(counts_df))
        .applyInArrow(decode_bucket, "written string, meant string")
    )
