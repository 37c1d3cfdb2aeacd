"""Encode and decode a text column with a BPE tokenizer that uses end-of-word markers.

Token ids are packed into one binary value per text as little-endian unsigned integers, the format
training code reads. Rows are processed independently, so duplicates are preserved and there is no
shuffle.
"""

import codecs
import re
import string
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from axlewatch.llm.batches import (
    as_list,
    broadcast_model,
    unflatten_bytes,
    flatten_bytes,
    slice_batches,
    split_words,
)
from axlewatch.llm.bpe import (
    StreamingDecoder,
    StreamingEncoder,
    to_byte_level,
    parse_bpe_model,
)
from axlewatch.llm.memo import WordCache
from axlewatch.llm.text import text_or_empty

# A plain word always pre-tokenizes into its lowercased letters and any trailing punctuation.
_TRAILING_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "'<>|[]\\^-"
)
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"
_WHITESPACE_PATTERN = re.compile(rb"[ \t-\r]")
_CHUNK_BYTES = 2 * 1024 * 1024
_STREAMED_AT_ONCE = 4096
_DECODE_BATCH_SIZE = 1 << 16


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Read and validate a tokenizer file. Executors get its contents and need no file access."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    parse_bpe_model(definition)
    return definition


class LibraryEncoder:
    """Adapts the ``tokenizers`` library to the :class:`StreamingEncoder` interface."""

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.no_padding()
        self._library.no_truncation()
        self._tokenize = self._library.model.tokenize

    def encode(self, chunks: Iterable[str]) -> Iterable[int]:
        return self.encode_text("".join(chunks))

    def encode_text(self, text: str) -> Iterable[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def encode_plain(self, words: Sequence[str]) -> Iterator[list[int]]:
        for word in words:
            yield [
                token.id
                for token in self._tokenize(
                    word if word.isascii() else to_byte_level(word)
                )
            ]


class TextCodec:
    """Encodes and decodes batches of texts. No token spans whitespace, so ids are cached per word.

    All ids come from the encoder, which is called on a cache miss. Texts are processed in chunks,
    so memory use is bounded apart from the input and output. Lookup tables are built lazily and
    live as long as the worker keeps the broadcast variable.
    """

    def __init__(
        self,
        definition: str,
        encoder_type: type = StreamingEncoder,
        id_type: str = "<u4",
        readable: bool = False,
        memo_bytes: int = 64 << 20,
    ) -> None:
        self._definition = definition
        self._encoder_type = encoder_type
        self._readable = readable
        self._id_type = np.dtype(id_type)
        self._memo_bytes = memo_bytes

    @cached_property
    def _encoder(self) -> StreamingEncoder | LibraryEncoder:
        return self._encoder_type(self._definition)

    @cached_property
    def _memos(self) -> tuple[WordCache, WordCache]:
        encoder = self._encoder
        typecode = self._id_type.char
        budget_unit = self._memo_bytes // 8

        def pack_ids(encoded: Iterable[Iterable[int]]) -> Iterator[bytes]:
            return (array(typecode, ids).tobytes() for ids in encoded)

        plain_cache = WordCache(
            lambda words: pack_ids(encoder.encode_plain(words)), 7 * budget_unit
        )
        plain_cache.known[""] = b""
        return plain_cache, WordCache(
            lambda words: pack_ids(map(encoder.encode_text, words)), budget_unit
        )

    @cached_property
    def _decoder(self) -> StreamingDecoder:
        return StreamingDecoder(self._definition, self._readable)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        data, offsets = flatten_bytes(texts)
        packed_ids = bytearray()
        output_offsets = np.zeros(len(offsets), np.int64)
        for start, end in _iter_chunk_ranges(data, offsets):
            offset_slice = slice(*offsets.searchsorted([start, end], "right"))
            text_offsets = (
                np.concatenate([[start], offsets[offset_slice], [end]]) - start
            )
            encode_chunk = (
                self._remembered if end - start <= 2 * _CHUNK_BYTES else self._streamed
            )
            output_offsets[offset_slice] = encode_chunk(
                data[start:end], text_offsets, packed_ids
            )[:-1]
        return unflatten_bytes(
            np.frombuffer(packed_ids, np.uint8), output_offsets, pa.binary()
        )

    def _streamed(
        self, data: np.ndarray, text_offsets: np.ndarray, packed_ids: bytearray
    ) -> Sequence[int]:
        """Streaming fallback for :meth:`_remembered` when a chunk has a word too long to buffer."""
        end_offsets = []
        for text in (
            data[text_start:text_end] for text_start, text_end in pairwise(text_offsets)
        ):
            starts = range(0, len(text), _STREAMED_AT_ONCE)
            byte_chunks = (
                text[start : start + _STREAMED_AT_ONCE].tobytes() for start in starts
            )
            ids = self._encoder.encode(codecs.iterdecode(byte_chunks, "utf-8"))
            for id_batch in batched(ids, _STREAMED_AT_ONCE):
                packed_ids += array(self._id_type.char, id_batch)
            end_offsets.append(len(packed_ids))
        return end_offsets

    def _remembered(
        self, data: np.ndarray, text_offsets: np.ndarray, packed_ids: bytearray
    ) -> Sequence[int]:
        """Append a chunk's ids to ``packed_ids`` via the caches; return each text's end offset."""
        words = split_words(unflatten_bytes(data, text_offsets, pa.string()))
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
        letters = pc.ascii_rtrim(
            pc.if_else(is_plain, words.distinct, ""), _TRAILING_PUNCTUATION
        )
        plain_cache, fallback_cache = self._memos
        ids_per_word = pc.binary_join_element_wise(
            _lookup_cached(pc.utf8_lower(letters), plain_cache),
            _lookup_cached(_strip_prefixes(words.distinct, letters), fallback_cache),
            b"",
        )
        ids, offsets = flatten_bytes(ids_per_word.take(words.codes))
        end_offsets = len(packed_ids) + offsets[words.bounds[1:]].astype(np.int64)
        packed_ids += ids.data
        return end_offsets

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value of packed token ids to text."""
        texts = []
        for value in as_list(packed_ids.fill_null(b"")):
            ids = np.frombuffer(value, self._id_type)
            starts = range(0, len(ids), _DECODE_BATCH_SIZE)
            chunks = (ids[start : start + _DECODE_BATCH_SIZE] for start in starts)
            texts.append("".join(self._decoder.decode(chunks)))
        return pa.array(texts, pa.string())


def _iter_chunk_ranges(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield byte ranges that end at the first whitespace or text boundary past the chunk size."""
    start = 0
    while start < len(data):
        min_end = min(start + _CHUNK_BYTES, len(data))
        text_end = int(offsets[offsets.searchsorted(min_end)])
        whitespace_match = _WHITESPACE_PATTERN.search(data.data, min_end, text_end)
        end = whitespace_match.start() if whitespace_match else text_end
        yield start, end
        start = end


def _strip_prefixes(words: pa.Array, prefixes: pa.Array) -> pa.Array:
    """Remove the corresponding prefix from each word."""
    data, offsets = flatten_bytes(words)
    prefix_offsets = flatten_bytes(prefixes)[1]
    suffix_offsets = offsets - prefix_offsets
    return unflatten_bytes(
        data[
            np.arange(suffix_offsets[-1])
            + prefix_offsets[1:].repeat(np.diff(suffix_offsets))
        ],
        suffix_offsets,
        pa.string(),
    )


def _lookup_cached(words: pa.Array, cache: WordCache) -> pa.Array:
    dict_array = words.dictionary_encode()
    return pa.array(cache.look_up(as_list(dict_array.dictionary)), pa.binary()).take(
        dict_array.indices
    )


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each text without truncation, returning ``doc_id`` and 32-bit ``ids``.

    Null or blank text produces no tokens. Merges of equal rank are applied left to right. Null and
    duplicate ``doc_id`` values pass through, other columns are ignored, and empty input returns no
    rows.
    """
    return apply_codec(
        documents, TextCodec(read_tokenizer_definition(tokenizer_path)), decode=False
    )


def round_trip(
    documents: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Run :func:`encode_texts` and :func:`decode_ids` in a single pass.

    Returns ``doc_id``, ``ids`` and ``decoded``.
    """
    codec = TextCodec(read_tokenizer_definition(tokenizer_path), readable=readable)
    return apply_codec(documents, codec, decode=True)


def decode_ids(
    encoded: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode ``ids`` with :class:`StreamingDecoder`, returning ``doc_id`` and ``decoded``.

    Null ``ids`` decode to an empty string.
    """
    codec = TextCodec(read_tokenizer_definition(tokenizer_path), readable=readable)
    broadcast_codec = broadcast_model(encoded.sparkSession, codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield batch.set_column(
                1, "decoded", broadcast_codec.value.decode(batch["ids"])
            )

    input_df = encoded.select("doc_id", "ids")
    return input_df.mapInArrow(
        decode_batches, StructType([input_df.schema[0]]).add("decoded", "string")
    )


def apply_codec(documents: DataFrame, codec: TextCodec, decode: bool) -> DataFrame:
    """Encode texts with ``codec``, returning ``doc_id``, ``ids`` and optionally ``decoded``."""
    broadcast_codec = broadcast_model(documents.sparkSession, codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = broadcast_codec.value.encode(batch["text"])
            encoded = batch.set_column(1, "ids", ids)
            yield (
                encoded.append_column("decoded", broadcast_codec.value.decode(ids))
                if decode
                else encoded
            )

    input_df = documents.select("doc_id", text_or_empty())
    schema = StructType([input_df.schema[0]]).add("ids", "binary")
    return input_df.mapInArrow(
        encode_batches, schema.add("decoded", "string") if decode else schema
    )
