"""Lossless round-trip tests for the entropy coder and the token store."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from axlewatch.llm.queries import get_tokenizer_path
from axlewatch.llm.rans import (
    SCALE_BITS,
    CorruptBlockError,
    RansCoder,
    build_frequency_table,
)
from axlewatch.llm.token_files import read_token_store, write_token_store
from tests.llm.corpus import documents, to_sorted_tuples


def make_skewed_ids_and_coder(
    size: int, vocab_size: int = 70_000
) -> tuple[np.ndarray, RansCoder]:
    ids = (np.random.default_rng(size).zipf(1.3, size) % vocab_size).astype("<u4")
    return ids, RansCoder(build_frequency_table(np.bincount(ids, minlength=vocab_size)))


@pytest.mark.parametrize("kinds", [1, 2, 70_000])
@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 1_048_576, 1_100_003])
def test_blocks_round_trip(size, kinds):
    ids, coder = make_skewed_ids_and_coder(size, kinds)
    assert np.array_equal(coder.decode(*coder.encode(ids), size, 0, size), ids)


def test_encoded_size_is_close_to_entropy_bound():
    ids, coder = make_skewed_ids_and_coder(1_000_000, 5000)
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    payload, checkpoints = coder.encode(ids)
    assert (
        len(payload) + sum(len(checkpoint.states) for checkpoint in checkpoints)
        < 1.03 * entropy_bytes
    )


def test_rare_ids_get_nonzero_frequency():
    frequencies = build_frequency_table(np.array([10**15, 0, 1]))
    assert frequencies.tolist() == [2**SCALE_BITS - 1, 0, 1]


def test_spans_decode_independently_and_corruption_is_detected():
    ids, coder = make_skewed_ids_and_coder(2_400_000)
    payload, checkpoints = coder.encode(ids)
    # The first span is corrupted on purpose.
    corrupted = payload[:100] + bytes([payload[100] ^ 1]) + payload[101:]
    decoded = coder.decode(corrupted, checkpoints, len(ids), 1_200_000, 2_200_000)
    assert np.array_equal(decoded, ids[1_200_000:2_200_000])
    for invalid_payload in (corrupted, payload[:-400]):
        with pytest.raises(CorruptBlockError):
            coder.decode(invalid_payload, checkpoints, len(ids), 0, len(ids))


def test_token_store_round_trips_all_rows_in_doc_id_order(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = [(i * 37 % 101, f"Text {i}, café " * i) for i in range(60)]
    rows += [(None, "no id"), (7, None), (-3, ""), (9, "go " * 1_100_000)] + [
        (200, "same")
    ] * 2
    path = str(tmp_path / "store [1]")
    write_token_store(
        documents(spark, rows), path, get_tokenizer_path(), end_id=1, block_tokens=500
    )

    stored = read_token_store(spark, path).orderBy("start").collect()
    assert to_sorted_tuples(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ) == (
        to_sorted_tuples(
            (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
            for doc_id, text in rows
        )
    )
    assert (stored[0].doc_id, stored[0].start) == (None, 0)
    assert all(prev.doc_id <= curr.doc_id for prev, curr in pairwise(stored[1:]))
    assert all(
        prev.start + len(prev.ids) // 4 == curr.start for prev, curr in pairwise(stored)
    )

    range_df = read_token_store(spark, path, stored[20].start - 1, stored[30].start)
    assert range_df.orderBy("start").collect() == stored[20:30]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, []), path, get_tokenizer_path(), end_id=1)


def test_empty_token_store_round_trips(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path / "s"), get_tokenizer_path(), end_id=70_000
    )
    assert read_token_store(spark, str(tmp_path / "s")).collect() == []
