"""Test the containment join against a brute-force comparison of all block-template pairs."""

import random
from fractions import Fraction
from itertools import pairwise, product

import pytest

from axlewatch.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from axlewatch.llm.licenses import find_matching_blocks, scan_licenses
from axlewatch.llm.queries import license_labels
from axlewatch.queries.inputs import table
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    uses_python_udf,
    tokenize_words,
)


def wording(block: str, template: str) -> float:
    bigrams = set(pairwise(template.split()))
    return (
        len(bigrams & set(pairwise(block.split()))) / len(bigrams) if bigrams else 1.0
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(25)]

    def generate_line(max_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(0, max_words))
        )

    templates = [(f"label {i}", generate_line(12)) for i in range(15)]
    texts = [[generate_line(30) for _ in range(3)] for _ in range(60)]
    expected = [
        (
            doc_id,
            block_index,
            template_index,
            len(shared_words),
            wording(block, template),
        )
        for doc_id, blocks in enumerate(texts)
        for block_index, block in enumerate(blocks)
        for template_index, (_, template) in enumerate(templates)
        if (shared_words := set(block.split()) & set(template.split()))
        and len(shared_words) >= Fraction(str(threshold)) * len(set(template.split()))
    ]
    documents_df = documents(spark, enumerate(map(".\n".join, texts)))
    result_df = find_matching_blocks(documents_df, templates, threshold)
    assert to_sorted_tuples(
        result_df.select("doc_id", "block", "template", "overlap", "wording")
    ) == (to_sorted_tuples(expected))


def test_each_notice_gets_its_own_label(spark):
    documents_df = documents(spark, enumerate(text for _, text in LICENSE_NOTICES))
    results = scan_licenses(documents_df).orderBy("doc_id").collect()
    assert [row.notices for row in results] == [
        [(0, label, 1, 1)] for label, _ in LICENSE_NOTICES
    ]


def test_score_distinguishes_notice_from_scattered_words(spark, tmp_path):
    texts = [
        "Copyright 2024, all rights reserved worldwide.",
        "All rights were reserved.",
        "All seats were reserved, and the crew knew their rights.",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = (
        license_labels(spark, str(tmp_path)).orderBy("doc_id").select("labels", "score")
    )
    assert result_df.collect() == [
        ("all-rights-reserved", score) for score in (1.0, 0.5, 0.0)
    ]


def test_detects_two_notices_on_one_line(spark):
    line = (
        "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."
    )
    (result,) = scan_licenses(documents(spark, [(1, line)])).collect()
    assert result.notices == [(0, "apache", 1.0, 1.0), (0, "cc-by-nc", 1.0, 1.0)]


def test_notice_pairs_in_one_block_yield_only_their_labels(spark):
    pairs = list(product(LICENSE_NOTICES, repeat=2))
    documents_df = documents(
        spark, enumerate(f"{first} {second}" for (_, first), (_, second) in pairs)
    )
    results = scan_licenses(documents_df).orderBy("doc_id").collect()
    assert [{notice.label for notice in row.notices} for row in results] == [
        {first, second} for (first, _), (second, _) in pairs
    ]


def test_notices_may_share_words(spark):
    lines = [
        "Licensed under CC BY-SA 4.0 or the Apache License, Version 2.0",
        "The work is this: this work is licensed under the GNU Lesser General Public License",
    ]
    results = (
        scan_licenses(documents(spark, enumerate(lines))).orderBy("doc_id").collect()
    )
    assert [[notice.label for notice in row.notices] for row in results] == [
        ["apache", "cc-by-sa"],
        ["lgpl"],
    ]


def test_detects_license_names_and_notices_in_edge_case_rows(spark):
    multiline_notice = (
        "Intro.\nThis is free and unencumbered code\nreleased into the public domain."
    )
    rows = [
        (1, "CC-BY, cc by; MIT.\nlicense émit license"),
        (2, multiline_notice),
        (2, multiline_notice),
        (None, "word " * 200_000 + "apache license"),
        (3, None),
        (4, ""),
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert not uses_python_udf(result_df)
    assert to_sorted_tuples(result_df) == [
        (1, 8, [(0, "cc-by"), (2, "cc-by"), (4, "mit")], []),
        (2, 12, [], [(1, "unlicense", 10 / 11, 8 / 10)]),
        (2, 12, [], [(1, "unlicense", 10 / 11, 8 / 10)]),
        (3, 0, [], []),
        (4, 0, [], []),
        (None, 200_002, [(200_000, "apache")], []),
    ]


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    result_df = scan_licenses(
        documents(spark, [(1, "MIT license")]), templates=[], names={}
    )
    assert result_df.collect() == [(1, 2, [], [])]


def test_query_counts_every_license_name_occurrence(spark, fleet_dir):
    texts = dict(
        table(spark, fleet_dir, "documents").select("doc_id", "text").collect()
    )
    results = license_labels(spark, fleet_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        words = tokenize_words(texts[row.doc_id])
        label_by_position = {
            start: label
            for name, label in LICENSE_NAMES.items()
            for start, word in enumerate(words)
            if name.startswith(word)
            and words[start : start + name.count(" ") + 1] == name.split()
        }
        position_bounds = (
            min(label_by_position, default=None),
            max(label_by_position, default=None),
        )
        labels = sorted(set(label_by_position.values()))
        assert row[1:6] == (
            len(words),
            len(label_by_position),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
