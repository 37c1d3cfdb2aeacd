"""Test the filter audit against a brute-force run of every filter order on synthetic texts."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, size, spark_partition_id, when

from axlewatch.llm.filter_audit import audit_filters, find_exact_duplicates
from tests.llm.corpus import (
    make_df,
    to_sorted_tuples,
    generate_words,
    with_conflicting_columns,
)


def corpus(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())
    )


def failures(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    failed_by_filter = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": not set(text).isdisjoint("#$%&*|"),
        "E": doc_id is not None and doc_id > min(same_text_ids),
    }
    return {filter_id for filter_id, failed in failed_by_filter.items() if failed}


def audit_filter_permutations(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[k] == 1} - {None} for k in (1, 2)
    )
    steps, shapley = [], Counter()
    for source_name in {source or "" for _, _, source in rows}:
        source_rows = [row for row in rows if (row[2] or "") == source_name]
        doc_failures = [
            (doc_id, failures(doc_id, text or "", rows))
            for doc_id, text, _ in source_rows
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = doc_failures
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [row for row in remaining if filter_id not in row[1]]
                redundant = sum(
                    filter_id in failed for _, failed in doc_failures
                ) - len(removed)
                unique = sum(failed == {filter_id} for _, failed in doc_failures)
                removed_per_label = (
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (high_quality_ids, toxic_ids)
                )
                steps.append(
                    (
                        source_name,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_per_label,
                    )
                )
                shapley[source_name, filter_id] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps]


def test_audit_matches_sequential_filtering_for_every_order(spark):
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(200)]
    texts = [
        None,
        "",
        " \t",
        "A" + "é" * 49,
        "A" + "𠀀" * 48,
        " ".join(generate_words(rng, 40_000)),
    ]
    texts += [
        "\x0b".join(distinct_words),
        " ".join(distinct_words[1:]),
        "\xa0".join(distinct_words),
        "a A a",
    ]
    texts += [
        " ".join(distinct_words * 2),
        "\r\n".join([*distinct_words, *distinct_words, "w0"]),
        "x x x &",
    ]
    texts += [
        f"{text or ''} {suffix}" for text in texts[5:8] for suffix in ("|", "Z" * 40)
    ]
    sources = ["web", "web", "books", "", None]
    rows = [
        (doc_id, rng.choice(texts), rng.choice(sources)) for doc_id in range(90, 0, -1)
    ]
    rows += [rows[-1], rows[0], (5, "another text", "web"), (None, texts[6], "web")]
    labels = [(doc_id, *rng.choices([0, 1, None], k=2)) for doc_id in [*range(60)] * 2]
    labels.append((None, 1, 1))
    result_df = audit_filters(corpus(spark, rows), make_labels_df(spark, labels))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        audit_filter_permutations(rows, labels)
    )


def test_exact_duplicate_detection_handles_hash_collisions_and_skew(spark):
    text_col = when(col("id") < 2, col("id").cast("string")).otherwise("common")
    texts_df = spark.range(2_000).select(col("id"), text_col, lit(7))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        duplicates_df = find_exact_duplicates(
            texts_df.toDF("doc_id", "text", "text_hash")
        )
        doc_partitions = dict(
            duplicates_df.select("doc_id", spark_partition_id()).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(doc_partitions) == list(range(3, 2_000))
    assert max(Counter(doc_partitions.values()).values()) < len(doc_partitions) / 2


def test_supports_custom_filters(spark):
    corpus_df = corpus(spark, [(1, "a b", "s"), (2, "a b", "s"), (3, "c", "s")])
    result_df = audit_filters(
        corpus_df, make_labels_df(spark, []), {"L": lambda text, words: size(words) > 1}
    )
    assert to_sorted_tuples(
        result_df.select("filter_order", "step", "removed", "shapley")
    ) == [
        ("EL", 1, 1, 1),
        ("EL", 2, 1, 3),
        ("LE", 1, 2, 3),
        ("LE", 2, 0, 1),
    ]
    with pytest.raises(ValueError, match="letter"):
        audit_filters(corpus_df, make_labels_df(spark, []), copy_filter="A")


def test_empty_input_returns_no_audit_rows(spark):
    assert (
        audit_filters(corpus(spark, []), make_labels_df(spark, [(1, 1, 1)])).collect()
        == []
    )
