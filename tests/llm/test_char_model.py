"""Test the character model against naive n-gram counts. All words are synthetic."""

import random
from collections import Counter

from axlewatch.llm.char_model import END, START, fit_char_model
from tests.llm.corpus import documents, generate_words

IDEOGRAPHS = [chr(code) for code in range(0x4E00, 0x5A00)]


def test_ngram_counts_match_reference(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices(IDEOGRAPHS, k=6)) for _ in range(4_000)]
    words += [*generate_words(rng, 2_000), "a", "größe", "𠀀é𠀁"]
    texts = [" ".join(words[start::40]) for start in range(40)]
    model = fit_char_model(documents(spark, enumerate([*texts, None, "", " 12, "])))

    expected = Counter(
        padded_word[start : start + length]
        for padded_word in (START + word + END for word in words)
        for length in range(1, 6)
        for start in range(len(padded_word) - length + 1)
    )
    expected[""] = sum(len(word) + 1 for word in words)
    assert dict(model.grams.collect()) == expected
