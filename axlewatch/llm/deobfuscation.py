"""Deobfuscate leetspeak, inserted spaces and repeated characters with a noisy-channel model.

Each observed word is expanded into a lattice of candidate decodings. A path's cost is the channel
cost of its obfuscations plus the character model's cost for the decoded letters. The Viterbi
algorithm finds the lowest-cost path.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from axlewatch.llm.char_model import END, START

# Maps each symbol to the letters it can replace. An asterisk can mask any vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Matches digits with the signs and separators used in amounts, dates, arithmetic and phone numbers.
_NUMBER_PATTERN = re.compile(r"[^\w@]{0,2}\d+(?:\W{1,3}\d+)* ?\W?")
# Matches a sequence of letters with no consecutive repeats, or a run of a single character.
_SEGMENT_PATTERN = re.compile(r"((?:([^\W\d_])(?!\2))+|(.)\3*)", re.DOTALL)
# If any token has multiple characters, spaces are treated as separating syllables, not letters.
_MULTI_CHAR_PATTERN = re.compile(r"\w\w")

# A lattice arc: (output text, character model input, channel cost).
Arc = tuple[str, str, float]


@dataclass(frozen=True)
class NoisyChannel:
    """Channel costs for each type of spelling variation, as negative natural log probabilities."""

    symbol_for_letter: float = 3.0
    doubled: float = 5.0
    stretched: float = 1.0
    space_between_letters: float = 1.0
    space_between_syllables: float = 9.0
    symbol_between_letters: float = 3.0
    symbol_between_syllables: float = 9.0
    literal_symbol: float = 4.0
    jumbled_symbol: float = 7.0


class WordDecoder:
    """Decodes lowercase words or token sequences using a character model of the given ``order``."""

    def __init__(self, order: int, channel: NoisyChannel = NoisyChannel()) -> None:
        self.order, self._channel = order, channel

    def stretches(self, word: str) -> Iterator[str]:
        """Yield strings that contain every n-gram looked up on any path through the word's lattice."""
        contexts, context_start = {START}, 1 - self.order
        for arcs in self.lattice(word):
            sequences = {
                context + chars for context in contexts for _, chars, _ in arcs
            }
            contexts = {
                START if seq[-1] == END else seq[context_start:] for seq in sequences
            }
            yield from sequences

    def lattice(self, word: str) -> Iterator[list[Arc]]:
        """Yield the candidate arcs for each segment of a word, followed by the end-of-word arc."""
        if word.startswith("("):
            yield self._edge("(")
        yield from self._core(word.removeprefix("(").removesuffix("!"))
        if word.endswith("!"):
            yield self._edge("!")
        yield [("", END, 0.0)]

    def _edge(self, symbol: str) -> list[Arc]:
        """Return arcs that treat a leading or trailing symbol as zero-cost punctuation or a letter."""
        return [(symbol, END, 0.0), *self._letters(symbol, 1)]

    def _core(self, word: str) -> Iterator[list[Arc]]:
        """Yield the candidate arcs for each segment of the word's body.

        A word without letters is either fully decoded or left unchanged (see :meth:`_as_written`).
        """
        channel = self._channel
        has_letters = any(map(str.isalpha, word))
        segments = _SEGMENT_PATTERN.findall(word)
        space_cost = channel.space_between_letters
        if _MULTI_CHAR_PATTERN.search(word):
            space_cost = channel.space_between_syllables
        for i, (run, _, char) in enumerate(segments):
            if not char:
                yield [(run, run, 0.0)]
            elif char.isalpha():
                yield self._repeats(char, len(run), 0.0)
            elif char == " ":
                yield [(run, END, 0.0), ("", "", space_cost)]
            elif char in LEETSPEAK and not has_letters:
                yield self._letters(char, len(run))
            else:
                arcs = [(run, END, channel.literal_symbol)]
                if 0 < i < len(segments) - 1 and not char.isdigit():
                    if min(len(segments[i - 1][0]), len(segments[i + 1][0])) == 1:
                        arcs.append(("", "", channel.symbol_between_letters))
                    else:
                        arcs.append(("", "", channel.symbol_between_syllables))
                yield arcs + self._letters(char, len(run))

    def _as_written(self, word: str) -> float:
        """Return the cost of leaving a word without letters unchanged.

        Numbers and runs of a single symbol are common in normal text, so mixed symbols cost more.
        """
        body = word.removeprefix("(").removesuffix("!")
        runs = [
            run for run, _, char in _SEGMENT_PATTERN.findall(body) if char in LEETSPEAK
        ]
        if _NUMBER_PATTERN.fullmatch(body) or len({run[0] for run in runs}) < 2:
            return self._channel.literal_symbol * len(runs)
        return self._channel.jumbled_symbol * sum(map(len, runs))

    def _letters(self, symbol: str, run_length: int) -> list[Arc]:
        cost = self._channel.symbol_for_letter
        letters = LEETSPEAK.get(symbol, "")
        return [
            arc for letter in letters for arc in self._repeats(letter, run_length, cost)
        ]

    def _repeats(self, letter: str, run_length: int, cost: float) -> list[Arc]:
        """Return arcs that keep a run of one letter or collapse it to one or two characters."""
        penalty = self._channel.doubled if run_length == 2 else self._channel.stretched
        arcs = [
            (letter * n, letter * n, cost + penalty) for n in (1, 2)[: run_length - 1]
        ]
        return [(letter * run_length, letter * run_length, cost), *arcs]

    def cheapest(self, word: str, costs: Mapping[str, float]) -> str:
        """Return the Viterbi decoding of a word, keeping only the lowest-cost path per context."""
        context_start = 1 - self.order
        literal_cost = (
            math.inf if any(map(str.isalpha, word)) else self._as_written(word)
        )
        paths = {START: (0.0, None)}
        for arcs in self.lattice(word):
            next_paths = {}
            for prev_context, (path_cost, backpointer) in paths.items():
                for output, model_input, arc_cost in arcs:
                    context = prev_context
                    total_cost = path_cost + arc_cost
                    for char in model_input:
                        if char != END:
                            context += char
                            total_cost += costs[context]
                            context = context[context_start:]
                        elif context != START:
                            total_cost += costs[context + END]
                            context = START
                    if total_cost < (
                        next_paths[context][0]
                        if context in next_paths
                        else literal_cost
                    ):
                        next_paths[context] = (total_cost, (backpointer, output))
            if not next_paths:
                return word
            paths = next_paths

        outputs, backpointer = [], paths[START][1]
        while backpointer:
            backpointer, output = backpointer
            outputs.append(output)
        return "".join(reversed(outputs))
