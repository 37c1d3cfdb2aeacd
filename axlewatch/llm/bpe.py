"""Streaming byte-pair encoding (BPE) and decoding, with memory use independent of text length.

The merge list bounds how far back new input can change a token: see Berglund and van der Merwe,
"Formalizing BPE Tokenization" (2023). Tokens outside that lookahead are emitted immediately.
"""

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from axlewatch.llm.batches import flatten_bytes

_NO_MERGE = 1 << 30
# Length of the longest contraction that the pre-tokenizer matches literally, such as 're.
_CONTRACTION = 3

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def to_byte_level(text: str) -> str:
    """Map the UTF-8 bytes of ``text`` to the byte-level BPE alphabet."""
    return text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def parse_bpe_model(tokenizer_json: str) -> dict:
    """Parse the tokenizer's model, which must be byte-level BPE with an end-of-word suffix."""
    model = json.loads(tokenizer_json)["model"]
    if model.get("type") != "BPE" or not model.get("end_of_word_suffix"):
        raise ValueError(
            "only BPE tokenizers that mark the ends of words are supported"
        )
    return model


def compute_lookahead(
    merges: Sequence[tuple[int, int, int]], token_lengths: Sequence[int]
) -> int:
    """Return an upper bound on the number of trailing input bytes whose tokens can still change.

    ``merges`` holds ``(left, right, merged)`` in rank order. Tokens at the end of the input are
    unstable, and instability only propagates left through a merge with an unstable token. Merges
    apply in order, so one pass finds how far from the end each token can start and be unstable.
    """
    depth = [0] * len(token_lengths)
    used_ids = set()
    for left, right, merged in merges:
        if merged in used_ids:
            raise ValueError("a merge makes a token that an earlier merge already uses")
        used_ids.update((left, right))
        depth[left] = max(depth[left], depth[right] + token_lengths[left])
        depth[merged] = max(depth[merged], depth[left])
    # The last byte is also unstable, since it may turn out to be the end of a word.
    return max(depth, default=0) + 1


class StreamingEncoder:
    """Encodes text chunks into the same token IDs that the tokenizer produces for the full text.

    Characters are classified by the tokenizer's own normaliser and pre-tokenizer to avoid Unicode
    table mismatches. The BPE merges are applied by this class.
    """

    def __init__(self, tokenizer_json: str) -> None:
        model = parse_bpe_model(tokenizer_json)
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._lengths = [0] * (max(vocabulary.values()) + 1)
        self._ends_word = bytearray(len(self._lengths))
        for token, token_id in vocabulary.items():
            self._lengths[token_id] = len(token.removesuffix(suffix))
            self._ends_word[token_id] = token.endswith(suffix)
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._inner = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._final = {
            token_id: vocabulary[token + suffix]
            for token, token_id in self._inner.items()
        }
        self.lookahead = compute_lookahead(merges, self._lengths)

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize = tokenizer.normalizer.normalize_str
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._specials = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._longest_special = max(map(len, self._specials), default=1)

    def encode(self, chunks: Iterable[str]) -> Iterator[int]:
        """Yield each token ID as soon as no later chunk can change it.

        Besides the current chunk, this buffers at most twice the lookahead, plus any incomplete
        sequence of combining marks, which normalisation may reorder.
        """
        pending: list[int] = []
        for part in self._word_parts(self._normalized(chunks)):
            if isinstance(part, int):
                yield part
                continue
            symbols, ends_word = part
            for start in range(0, len(symbols), self.lookahead):
                pending += map(
                    self._inner.__getitem__, symbols[start : start + self.lookahead]
                )
                if len(pending) > self.lookahead:
                    yield from self._take_stable(pending)
            if ends_word:
                pending[-1] = self._final[pending[-1]]
                yield from self._merge(pending)
                pending = []

    def encode_text(self, text: str, chunk_chars: int = 4096) -> Iterator[int]:
        """Encode an in-memory string by passing it to :meth:`encode` in chunks."""
        return self.encode(
            text[i : i + chunk_chars] for i in range(0, len(text), chunk_chars)
        )

    def encode_plain(self, words: Sequence[str]) -> Iterator[list[int]]:
        """Yield one list of token IDs per word. Each word must consist only of letters."""
        token_ids = []
        for token_id in self.encode_text(" ".join(words)):
            token_ids.append(token_id)
            if self._ends_word[token_id]:
                yield token_ids
                token_ids = []

    def _merge(self, token_ids: list[int]) -> list[int]:
        """Merge the leftmost lowest-rank pair in place until no more merges apply."""
        get_rank = self._ranks.get
        merged_ids = self._merged
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(token_ids)]
        while ranks and (rank := min(ranks)) < _NO_MERGE:
            index = ranks.index(rank)
            token_ids[index] = token_id = merged_ids[rank]
            del token_ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((token_ids[index - 1], token_id), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((token_id, token_ids[index + 1]), _NO_MERGE)
        return token_ids

    def _take_stable(self, pending: list[int]) -> Iterator[int]:
        """Yield tokens outside the trailing lookahead and remove their bytes from ``pending``."""
        for token_id in self._merge(pending.copy()):
            if len(pending) - self._lengths[token_id] < self.lookahead:
                break
            del pending[: self._lengths[token_id]]
            yield token_id

    def _normalized(self, chunks: Iterable[str]) -> Iterator[tuple[str, bool] | int]:
        """Yield special token IDs and normalised ``(text, is_final)`` segments.

        A segment is final if it is followed by a special token or the end of the input.
        """
        buffer = ""
        for chunk in chunks:
            buffer += chunk
            while special_match := self._special.search(buffer):
                yield self._normalize(buffer[: special_match.start()]), True
                yield self._specials[special_match.group()]
                buffer = buffer[special_match.end() :]
            split_index = len(buffer) - self._longest_special
            while split_index > 0 and _may_combine(buffer[split_index]):
                split_index -= 1
            if split_index > 0:
                yield self._normalize(buffer[:split_index]), False
                buffer = buffer[split_index:]
        yield self._normalize(buffer), True

    def _word_parts(self, segments: Iterable) -> Iterator[tuple[str, bool] | int]:
        """Yield special token IDs and byte-level word fragments as ``(symbols, ends_word)``.

        If a long word may continue in the next segment, its known prefix is emitted. A placeholder
        of the same character class is prepended to that segment so the pre-tokenizer continues it.
        """
        buffer, placeholder = "", ""
        for segment in segments:
            if isinstance(segment, int):
                yield segment
                continue
            text = placeholder + buffer + segment[0]
            is_final = segment[1]
            skip_chars = len(placeholder)
            buffer = ""
            placeholder = ""
            for symbols, (start, end) in self._cut(text):
                if (
                    not is_final
                    and not skip_chars
                    and len(text) - start <= _CONTRACTION
                ):
                    buffer = text[start:]
                    break
                if not is_final and end == len(text):
                    placeholder = "a" if len(self._cut("a" + text[-1])) == 1 else "!"
                yield symbols[skip_chars:], not placeholder
                skip_chars = 0


def _may_combine(char: str) -> bool:
    """Check for a mark or Hangul jamo, which normalisation may join to the previous character."""
    return unicodedata.category(char)[0] == "M" or 0x1160 <= ord(char) <= 0x11FF


class StreamingDecoder:
    """Decodes chunks of token IDs into chunks of text.

    By default, the output matches the tokenizers library with no decoder configured: raw
    vocabulary tokens separated by spaces. With ``readable``, the output is the normalised text,
    with a space after each word.
    """

    def __init__(self, tokenizer_json: str, readable: bool = False) -> None:
        suffix = parse_bpe_model(tokenizer_json)["end_of_word_suffix"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special_tokens = tokenizer.get_added_tokens_decoder()

        def decode_token(token_id: int) -> bytes:
            token = tokenizer.id_to_token(token_id)
            if not readable or token_id in special_tokens:
                return f"{token} ".encode()
            stem = token.removesuffix(suffix)
            return stem.translate(_UNICODE_TO_BYTE).encode("latin-1") + b" " * (
                stem != token
            )

        self._size = tokenizer.get_vocab_size()
        self._contents = pa.array(
            [*map(decode_token, range(self._size)), b""], pa.binary()
        )

    def decode(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the decoded text for each chunk, skipping unknown token IDs.

        Only an incomplete UTF-8 sequence and a pending trailing space are buffered between chunks.
        Invalid byte sequences are replaced with U+FFFD.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        pending_space = b""
        for token_ids in chunks:
            clamped_ids = np.minimum(np.asarray(token_ids, np.uint32), self._size)
            data = (
                pending_space
                + flatten_bytes(self._contents.take(clamped_ids))[0].tobytes()
            )
            pending_space = b" " * data.endswith(b" ")
            yield utf8_decoder.decode(data.removesuffix(b" "))
        yield utf8_decoder.decode(b"", final=True)
