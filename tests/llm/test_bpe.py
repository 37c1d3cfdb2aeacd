"""Test the streaming encoder and decoder against the reference ``tokenizers`` library."""

import json
import random
import tracemalloc
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from axlewatch.llm.bpe import StreamingDecoder, StreamingEncoder, compute_lookahead
from axlewatch.llm.memo import ENTRY_BYTES, WordCache
from axlewatch.llm.queries import get_tokenizer_path
from axlewatch.llm.tokenization import (
    LibraryEncoder,
    TextCodec,
    decode_ids,
    encode_texts,
    read_tokenizer_definition,
    round_trip,
)
from tests.llm.corpus import documents, to_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *"aeisrtlvAEJ'!.,12 \t\n\x00\x1c\x85\xa0ßÉÿΣİ中😀<|>",
    *("́", "̣", "̌", "ᄀ", "ᅡ", "ᆨ", "​", "Å"),
    *(
        "'re",
        "'ll",
        "'s",
        "the",
        "tion",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer_definition(get_tokenizer_path())


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def encoder(definition) -> StreamingEncoder:
    return StreamingEncoder(definition)


@pytest.fixture(scope="module", params=[StreamingEncoder, LibraryEncoder])
def codec(request, definition) -> TextCodec:
    return TextCodec(definition, request.param)


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(text=texts, chunk_chars=st.integers(1, 9))
def test_encoding_matches_reference_for_any_chunk_size(
    library, encoder, text, chunk_chars
):
    assert list(encoder.encode_text(text, chunk_chars)) == encode_with_reference(
        library, text
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(batch=st.lists(texts, min_size=1, max_size=5))
def test_batch_encode_and_decode_match_reference(library, codec, batch):
    packed = codec.encode(pa.array(["left out", *batch]).slice(1))
    ids = [np.frombuffer(value, "<u4").tolist() for value in packed.to_pylist()]
    assert ids == [encode_with_reference(library, text) for text in batch]
    assert codec.decode(packed).to_pylist() == library.decode_batch(
        ids, skip_special_tokens=False
    )


def test_latin1_letters_followed_by_ascii_match_reference(library, codec):
    letters = [chr(code) for code in range(256) if chr(code).isalpha()]
    text = " ".join(
        f"a{letter}{chr(code) * 2}" for letter in letters for code in range(33, 127)
    )
    packed = codec.encode(pa.array([text]))[0].as_py()
    assert np.frombuffer(packed, "<u4").tolist() == encode_with_reference(library, text)


@pytest.mark.parametrize("alphabet", ["a", "ab", "etaoins", "!.", "éa中", "😀"])
def test_encodes_words_longer_than_lookahead(library, encoder, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=12 * encoder.lookahead + 1))
    assert list(encoder.encode_text(word, 97)) == encode_with_reference(library, word)


def test_unbounded_word_yields_tokens_incrementally(library, encoder):
    first_ids = list(islice(encoder.encode(repeat("station")), 500))
    assert first_ids == encode_with_reference(library, "station" * 2000)[:500]


def test_lookahead_covers_right_to_left_merge_chain(definition):
    letters = "abcdefghijkl"
    merges = [[letters[i], letters[i + 1]] for i in reversed(range(len(letters) - 1))]
    tokens = [*letters, *(f"{letter}</w>" for letter in letters), *map("".join, merges)]
    config = json.loads(definition) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    definition = json.dumps(config)
    encoder = StreamingEncoder(definition)
    reference = Tokenizer.from_str(definition)

    assert encoder.lookahead == len(letters)
    assert (
        encode_with_reference(reference, letters)[0]
        != encode_with_reference(reference, letters + "a")[0]
    )
    for offset in range(2 * len(letters)):
        text = "l" * offset + letters * 5
        assert list(encoder.encode_text(text, 1)) == encode_with_reference(
            reference, text
        )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier merge"):
        compute_lookahead([(2, 0, 3), (0, 1, 2)], [1, 1, 2, 3])


def test_decoder_buffers_characters_split_across_tokens(definition, library):
    decoder = StreamingDecoder(definition, readable=True)
    ids = encode_with_reference(library, "Snow ☃𝔘 man")
    chunks = list(decoder.decode([token_id] for token_id in [*ids, 10**6]))
    assert "".join(chunks) == "snow ☃ 𝔘 man"
    assert "".join(decoder.decode([encode_with_reference(library, "𝔘")[:-1]])) == "�"


def test_full_cache_keeps_oldest_entries_and_returns_correct_values():
    cache = WordCache(
        lambda words: map(str.encode, words), capacity=4 * (ENTRY_BYTES + 2)
    )
    for words in ("abc", "defg", "ha"):
        assert cache.look_up(list(words)) == [word.encode() for word in words]
    assert len(cache.known) <= 4 and "b" in cache.known


def test_codec_uses_streaming_encoder_for_all_tokens(definition, library):
    class SpyEncoder(StreamingEncoder):
        def encode(self, chunks):
            for token in super().encode(chunks):
                emitted.append(token)
                yield token

    emitted = []
    text = "Unusual words don't repeat; 12 größere <|endoftext|> 中文!"
    TextCodec(definition, SpyEncoder).encode(pa.array([text]))
    assert sorted(emitted) == sorted(encode_with_reference(library, text))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(batch=st.lists(texts, max_size=5), chunk_bytes=st.integers(1, 30))
def test_batch_encoding_matches_reference_for_any_chunk_size(
    library, codec, batch, chunk_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("axlewatch.llm.tokenization._CHUNK_BYTES", chunk_bytes)
        patch.setattr("axlewatch.llm.tokenization._STREAMED_AT_ONCE", 3)
        packed = codec.encode(pa.array(batch, pa.string())).to_pylist()
    assert packed == [
        np.array(encode_with_reference(library, text), "<u4").tobytes()
        for text in batch
    ]


@pytest.mark.parametrize("unit", ["the station, ", "thestation,"])
def test_working_memory_does_not_grow_with_text_length(definition, monkeypatch, unit):
    monkeypatch.setattr("axlewatch.llm.tokenization._CHUNK_BYTES", 1 << 12)
    codec = TextCodec(definition)
    text = pa.array([unit * 30_000])
    codec.encode(pa.array([unit]))
    proxy_pool = pa.proxy_memory_pool(default_pool := pa.default_memory_pool())
    pa.set_memory_pool(proxy_pool)
    tracemalloc.start()
    try:
        output_bytes = codec.encode(text).nbytes
        peak_bytes = tracemalloc.get_traced_memory()[1] + proxy_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
    assert peak_bytes < 1.2 * output_bytes + 250_000


def test_dataframe_round_trip_handles_edge_cases(spark, library):
    rows = [(1, "It's here.")] * 2 + [
        (None, "é"),
        (2, None),
        (3, " "),
        (4, "go " * 90_000),
    ]
    expected = [
        (
            doc_id,
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in (
            (doc_id, encode_with_reference(library, text)) for doc_id, text in rows
        )
    ]
    docs_df = documents(spark, rows)
    assert to_sorted_tuples(
        round_trip(docs_df, get_tokenizer_path())
    ) == to_sorted_tuples(expected)
    decoded_df = decode_ids(
        encode_texts(docs_df, get_tokenizer_path()), get_tokenizer_path()
    )
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(
        (row[0], row[2]) for row in expected
    )
    assert round_trip(documents(spark, []), get_tokenizer_path()).isEmpty()
