"""Test phrase search and benchmark overlap against a brute-force sliding-window scan."""

import random

import pyarrow as pa

from axlewatch.llm.decontamination import drop_contaminated, find_contamination
from axlewatch.llm.positional_index import find_phrases, read_index, write_index
from tests.llm.corpus import (
    documents,
    make_df,
    to_sorted_tuples,
    uses_python_udf,
    with_conflicting_columns,
    tokenize_words,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, item_id=pa.int64(), text=pa.string())
    )


def find_contamination_brute_force(
    text: str | None, items: list[tuple], width: int
) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(words), sorted(matched_item_ids - {None}), sorted(matched_positions)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(4)

    def generate_text(num_words: int) -> str:
        return " ".join(
            rng.choices("a B, c d- é É".split(), [9, 5, 3, 2, 1, 1], k=num_words)
        )

    items = [(item_id, generate_text(rng.randint(4, 9))) for item_id in range(12)]
    items += [
        items[0],
        (20, "Rare"),
        (21, "a a a a a a"),
        (22, None),
        (23, "?"),
        (None, "no id"),
    ]
    items += [(24, "a absent"), (25, items[1][1])]
    rows = [(doc_id, generate_text(rng.randint(0, 60))) for doc_id in range(80)]
    rows += [
        rows[3],
        (4, generate_text(50)),
        (None, "no id"),
        (None, "no"),
        (None, "x id"),
        (90, None),
    ]
    rows += [(91, "x " * 100_000 + "rare")]

    documents_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    result_df = find_contamination(documents_df, benchmark_df, width=5)
    assert not uses_python_udf(result_df)
    actual = [
        (
            *row[:3],
            [pos for span in row.spans for pos in range(span.first, span.last + 1)],
        )
        for row in result_df.collect()
    ]
    expected = [
        (doc_id, *find_contamination_brute_force(text, items, 5))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)

    clean_df = drop_contaminated(documents_df, benchmark_df, width=5)
    expected_clean = [
        row for row, result in zip(rows, expected, strict=True) if not result[-1]
    ]
    assert clean_df.dtypes == documents_df.dtypes
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        expected_clean
    )


def test_proximity_search_matches_words_within_slack(spark, tmp_path):
    rows = [
        (1, "the quick brown fox"),
        (2, "so the quick and brown fox"),
        (3, "the brown quick fox"),
        (4, "the quick is far from the brown fox"),
        (5, "the quick brown dog the quick brown"),
    ]
    write_index(documents(spark, rows), str(tmp_path / "index"))
    index = read_index(spark, str(tmp_path / "index"))
    phrases_df = make_df(spark, [("the quick brown fox",), (None,)], phrase=pa.string())
    result_df = find_phrases(index, phrases_df, slack=1).select(
        "doc_id", "first", "last", "exact"
    )
    assert to_sorted_tuples(result_df) == [
        (1, 0, 3, True),
        (2, 1, 5, False),
        (3, 0, 3, False),
    ]


def test_distinguishes_exact_from_proximity_matches(spark):
    documents_df = documents(
        spark, [(1, "a b c d"), (2, "a b x c d"), (3, "a x x b x x c d")]
    )
    result_df = find_contamination(
        documents_df, make_benchmark_df(spark, [(7, "a b c d")]), slack=1
    )
    summary_df = result_df.selectExpr(
        "doc_id", "item_ids", "exact_item_ids", "size(exact_spans)"
    )
    assert to_sorted_tuples(summary_df) == [
        (1, [7], [7], 1),
        (2, [7], [], 0),
        (3, [], [], 0),
    ]


def test_rare_term_lookup_skips_most_postings(spark, tmp_path):
    words = [f"w{i % 5_000}" for i in range(400_000)]
    write_index(
        documents(spark, [(1, " ".join([*words, "rare"]))]), str(tmp_path / "index")
    )
    index = read_index(spark, str(tmp_path / "index"))
    postings_df = index.lists_of(make_df(spark, [("rare",)], term=pa.string())).select(
        "term", "position"
    )
    assert postings_df.collect() == [("rare", len(words))]
    scan = postings_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= len(words) / 10


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
