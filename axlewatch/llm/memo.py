"""A cache of token ids per word, with a size limit in bytes."""

from collections.abc import Callable, Iterable

_MAX_WORD_LENGTH = 64
# Python's overhead per entry: an empty string, an empty bytes object and a dictionary slot.
ENTRY_BYTES = 130


class WordCache:
    """Cache the result of ``compute`` for each word. Long words rarely recur and are not cached.

    When full, the cache evicts its newest entries down to 75% of capacity. Common words tend to
    appear early, so they stay cached.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[bytes]], capacity: int
    ) -> None:
        self.known: dict[str, bytes] = {}
        self._compute = compute
        self._capacity = capacity
        self._size = 0

    def look_up(self, words: list[str]) -> list[bytes]:
        """Return results for a list of distinct words, computing all cache misses in one call."""
        results = list(map(self.known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        misses = [words[i] for i in miss_indices]
        for i, word, result in zip(
            miss_indices, misses, self._compute(misses), strict=True
        ):
            results[i] = result
            if len(word) <= _MAX_WORD_LENGTH:
                self.known[word] = result
                self._size += ENTRY_BYTES + len(word) + len(result)
        if self._size > self._capacity:
            while self._size > 0.75 * self._capacity:
                self._size -= ENTRY_BYTES + sum(map(len, self.known.popitem()))
        return results
