"""Test phrase counts and collocations against brute-force n-gram counts on synthetic texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from axlewatch.llm.collocations import (
    CollocationSettings,
    mine_collocations,
    score_collocations,
)
from axlewatch.llm.suffix_forest import count_phrases, partition_prefixes
from axlewatch.llm.suffix_leaves import Leaves
from tests.llm.corpus import make_df, to_sorted_tuples, lower, with_conflicting_columns

WORDS = "the the the the The of New york é É z 𠀀 ｚ a-b".split() + [
    "in the end",
    "x\xa0y",
]
SEPARATORS = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "?!", " ; "]


def corpus(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, lang=pa.string(), text=pa.string())
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(num_words)
        )[:-1]

    random_rows = [
        (rng.choice(["en", "en", "und", None, "x y"]), generate_text(n % 60))
        for n in range(150)
    ]
    edge_cases = [
        ("en", None),
        ("en", ""),
        ("fr", " ., "),
        ("de", "la " * 3_000),
        ("es", "solo"),
    ]
    return [*random_rows, *random_rows[:20], *edge_cases]


def count_ngrams(rows: list[tuple]) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + 4, len(words)) + 1):
                    counts[lang or "und", words[start:end]] += 1
    return counts


def compute_top_collocations(
    rows: list[tuple], min_count: int, top_k: int
) -> list[tuple]:
    counts = count_ngrams(rows)
    candidates = [
        key for key, count in counts.items() if len(key[1]) > 1 and count >= min_count
    ]
    fragments = {
        (lang, words[start : start + length])
        for lang, words in candidates
        for length in range(2, len(words))
        for start in range(len(words) - length + 1)
        if 100 * counts[lang, words] >= 80 * counts[lang, words[start : start + length]]
    }
    scored = []
    for lang, words in set(candidates) - fragments:
        phrase_count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * phrase_count // sum(pair)
        )
        score = 2_000_000 * phrase_count // sum(weakest_split)
        scored.append(
            (
                lang,
                " ".join(words),
                phrase_count,
                *weakest_split,
                counts[lang, ()],
                score,
            )
        )
    ranks, top_rows = Counter(), []
    for lang, *row in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        top_rows += [(lang, ranks[lang], *row)] * (ranks[lang] <= top_k)
    return top_rows


@pytest.mark.parametrize("budget", [12, 1_000_000])
def test_counts_are_exact_under_any_memory_budget(spark, rows, budget, monkeypatch):
    monkeypatch.setattr("axlewatch.llm.suffix_forest._GROUPS_PER_TASK", 1_000)
    expected = (
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_ngrams(rows).items()
        if count >= 3 or not words
    )
    result_df = count_phrases(corpus(spark, rows), min_count=3, leaves_per_group=budget)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_frequent_word_is_split_across_groups_within_budget(spark):
    text = " ".join(f"the w{i}" for i in range(3_000))
    plan = partition_prefixes(
        corpus(spark, [("en", text)]), depth=4, leaves_per_group=500
    )
    (leaves,) = Leaves.of_texts(
        pa.record_batch({"lang": ["en"], "text": [text]}), depth=4
    )
    groups = plan.groups_of(leaves)
    assert np.bincount(groups).max() <= 500 and plan.groups <= 2 * 6_000 / 500 + 2
    assert len(set(groups[::2])) >= 3_000 / 500


def test_long_text_preserves_phrases_across_chunk_boundaries():
    words = [f"w{i % 70_000}" for i in range(560_000)]
    batch = pa.record_batch({"lang": ["en"], "text": [" ".join(words)]})
    chunks = [chunk.merged() for chunk in Leaves.of_texts(batch, depth=4)]
    packed = pa.Table.from_batches(
        chunk.packed(np.zeros_like(chunk.lang)) for chunk in chunks
    )
    totals = Leaves.unpacked(packed, depth=4).merged().node_totals([1] * 5)
    assert len(chunks) > 1
    assert [Counter(level["count"].to_pylist()) for level in totals] == [
        {560_000: 1},
        *(
            +Counter({8: 70_000 - num_truncated, 7: num_truncated})
            for num_truncated in range(4)
        ),
    ]


def test_top_collocations_match_brute_force(spark, rows):
    settings = CollocationSettings(min_count=3, per_language=25, leaves_per_group=400)
    result_df = mine_collocations(corpus(spark, rows), settings)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        compute_top_collocations(rows, 3, 25)
    )


def test_per_language_partial_ranking_is_distributed_across_tasks(
    spark, rows, planned_as_large
):
    result_df = mine_collocations(
        corpus(spark, rows), CollocationSettings(min_count=3, per_language=5)
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(lang#\d+, _w\d+#", plan)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        compute_top_collocations(rows, 3, 5)
    )


def test_split_tie_breaking_and_fragment_threshold_are_exact_beyond_64_bits(spark):
    scale = 10**18
    counts = {
        "": 9 * scale,
        "a": 5 * scale,
        "b": 6 * scale,
        "c": 5 * scale + 9,
        "a b c": 4 * scale,
    }
    counts |= {"a b": 5 * scale, "b c": 5 * scale + 1}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    schema = {
        "lang": pa.string(),
        "phrase": pa.string(),
        "length": pa.int32(),
        "count": pa.int64(),
    }
    assert to_sorted_tuples(score_collocations(make_df(spark, rows, **schema))) == [
        ("en", "a b c", 4 * scale, 5 * scale, 5 * scale + 1, 9 * scale, 799_999),
        ("en", "b c", 5 * scale + 1, 6 * scale, 5 * scale + 9, 9 * scale, 909_090),
    ]


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(corpus(spark, [])).collect() == []
