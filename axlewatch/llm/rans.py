"""Static range asymmetric numeral system (rANS) coder for blocks of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token ``i`` of a block goes to lane ``i mod lanes``. Each lane has a 64-bit state, all lanes share
one stream of 32-bit words, and each step advances all lanes in one vectorized operation.
"""

import zlib
from typing import NamedTuple

import numpy as np

SCALE_BITS = 20

_SLOTS = 1 << SCALE_BITS
_WORD_BITS = 32
# States stay below 2 ** 63, so they can be viewed as signed for indexing and unsigned for division.
_MIN_STATE = 1 << 31
_STEPS_PER_SPAN = 512
_MAX_LANES = 2048


class CorruptBlockError(ValueError):
    """Raised when stored data does not decode to the ids that were written."""


class Checkpoint(NamedTuple):
    """Lane ``states`` and ``word`` offset at the start of a span, plus the CRC-32 of its ids."""

    states: bytes
    word: int
    crc32: int


def build_frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** SCALE_BITS``, giving every observed id at least 1."""
    is_present = counts > 0
    spare_slots = _SLOTS - int(is_present.sum())
    if spare_slots < 0:
        raise ValueError("there are more distinct ids than the coder has slots")
    frequencies = is_present + (counts / max(counts.sum(), 1) * spare_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.int64)
        self._first_slot = self._frequency.cumsum() - self._frequency
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_at = ids.repeat(frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block of ids and return its payload and one checkpoint per span."""
        num_lanes = min(_MAX_LANES, len(ids) // _STEPS_PER_SPAN + 1)
        span_size = num_lanes * _STEPS_PER_SPAN
        states = np.full(num_lanes, _MIN_STATE, "<i8")
        # rANS is last-in, first-out, so encode in reverse order.
        spans = []
        for start in reversed(range(0, len(ids), span_size)):
            span_ids = ids[start : start + span_size].astype("<u4")
            spans.append(
                (
                    self._encode_span(span_ids, states),
                    states.tobytes(),
                    zlib.crc32(span_ids),
                )
            )

        payload, checkpoints = bytearray(), []
        for words, start_states, checksum in reversed(spans):
            checkpoints.append(Checkpoint(start_states, len(payload) // 4, checksum))
            payload += words
        return bytes(payload), checkpoints

    def _encode_span(self, ids: np.ndarray, states: np.ndarray) -> bytes:
        """Encode ids into ``states`` in place and return the words emitted by renormalization."""
        words = []
        for start in reversed(range(0, len(ids), len(states))):
            step_ids = ids[start : start + len(states)].astype(np.intp)
            state = states[: len(step_ids)]
            frequency = self._frequency[step_ids]
            if not frequency.all():
                raise ValueError("an id is missing from the frequency table")
            (overflow_lanes,) = (state >> (63 - SCALE_BITS) >= frequency).nonzero()
            words.append(state[overflow_lanes])
            state[overflow_lanes] = words[-1] >> _WORD_BITS
            quotient = (state.view(np.uint64) // frequency.view(np.uint64)).view(
                np.int64
            )
            state += quotient * (_SLOTS - frequency) + self._first_slot[step_ids]
        return np.concatenate(words[::-1]).astype("<u4").tobytes()

    def decode(
        self,
        payload: bytes,
        checkpoints: list[Checkpoint],
        block_size: int,
        start: int,
        end: int,
    ) -> np.ndarray:
        """Return ids ``[start, end)`` of a block, decoding only the spans that contain them."""
        if start >= end:
            return np.empty(0, "<u4")
        span_size = len(checkpoints[0].states) // 8 * _STEPS_PER_SPAN
        words = np.frombuffer(payload, "<u4", len(payload) // 4)
        spans = [
            self._decode_span(
                words, checkpoints[i], min(span_size, block_size - i * span_size)
            )
            for i in range(start // span_size, (end - 1) // span_size + 1)
        ]
        return np.concatenate(spans)[start % span_size :][: end - start]

    def _decode_span(
        self, words: np.ndarray, checkpoint: Checkpoint, size: int
    ) -> np.ndarray:
        states = np.frombuffer(checkpoint.states, "<i8").copy()
        offset = checkpoint.word
        ids = np.empty(size, "<u4")
        for start in range(0, size, len(states)):
            state = states[: size - start]
            slot = state & (_SLOTS - 1)
            ids[start : start + len(state)] = step_ids = self._id_at[slot].astype(
                np.intp
            )
            state >>= SCALE_BITS
            state *= self._frequency[step_ids]
            state += slot - self._first_slot[step_ids]
            (underflow_lanes,) = (state < _MIN_STATE).nonzero()
            if offset + len(underflow_lanes) > len(words):
                raise CorruptBlockError("a block ends too early")
            state[underflow_lanes] = (
                state[underflow_lanes] << _WORD_BITS
                | words[offset : offset + len(underflow_lanes)]
            )
            offset += len(underflow_lanes)
        if zlib.crc32(ids) != checkpoint.crc32:
            raise CorruptBlockError("a block does not match its checksum")
        return ids
