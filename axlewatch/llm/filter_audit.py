"""Audit how document filters overlap and what each removes at every position in the filter order.

Each document's failed filters are encoded as a bitmask. Documents are counted per bitmask, and
every permutation of the filters is evaluated from those counts without rescanning the corpus.
"""

import json
import math
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    split,
    when,
    xxhash64,
)

from axlewatch.llm.joins import prefilter_by_keys
from axlewatch.llm.text import text_hash
from axlewatch.sources.scratch import staged, compute_and_stage

# Takes a document's text and word array, and returns whether the document fails the filter.
RejectPredicate = Callable[[Column, Column], Column]

QUALITY_FILTERS: Mapping[str, RejectPredicate] = {
    "A": lambda text, words: size(words) < 200,
    "B": lambda text, words: size(array_distinct(words)) < size(words) / 2,
    "C": lambda text, words: regexp_count(text, lit("[A-Z]")) > length(text) / 50,
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
DUPLICATE_FILTER = "E"

# Above this limit there are too many permutations to enumerate.
MAX_FILTERS = 7

_ROW_KEY_COLUMNS = ["doc_id", "text_hash", "part"]


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, RejectPredicate] = QUALITY_FILTERS,
    copy_filter: str = DUPLICATE_FILTER,
) -> DataFrame:
    """Run :func:`evaluate_filter_orders` for ``filters`` and the duplicate filter.

    Each filter is named by a unique letter. The defaults reject a text with under 200 words (A),
    under half of its words distinct (B), over 2% uppercase letters (C), or any of ``#$%&*|`` (D).
    See :func:`failure_combinations` for how nulls and duplicate rows are handled.
    """
    filter_letters = "".join([*filters, copy_filter])
    if (
        not len(filter_letters)
        == len(set(filter_letters))
        == len(filters) + 1
        <= MAX_FILTERS
    ):
        raise ValueError(
            f"name at most {MAX_FILTERS} filters, each by a letter of its own"
        )
    failure_counts = compute_and_stage(
        documents.sparkSession,
        lambda: failure_combinations(documents, labels, filters),
        "failure-combinations",
    )
    return evaluate_filter_orders(failure_counts, filter_letters)


def failure_combinations(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, RejectPredicate] = QUALITY_FILTERS,
) -> DataFrame:
    """Return ``documents``, ``good`` and ``toxic`` counts per ``part`` and ``failures`` bitmask.

    Bit ``k`` represents filter ``k``, and the next bit represents :func:`find_exact_duplicates`.
    ``part`` is ``source``, with null replaced by the empty string. Texts are never truncated, and
    null text is treated as empty. Every row is counted, including duplicates. An id is good or
    toxic if any of its ``labels`` has ``quality`` or ``toxic`` equal to 1; null ids and labels set
    neither flag. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        "doc_id",
        coalesce("source", lit("")).alias("part"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn("text_hash", text_hash())
    text, words = col("text"), col("words")
    bits = (
        predicate(text, words).cast("int") * (1 << k)
        for k, predicate in enumerate(filters.values())
    )
    evaluated = texts.withColumn(
        "words", array_remove(split(text, r"[\x20\x09-\x0D]"), "")
    )
    evaluated = staged(
        evaluated.select(*_ROW_KEY_COLUMNS, sum(bits, lit(0)).alias("failures")),
        "failures",
    )

    duplicate_hashes = (
        evaluated.groupBy("text_hash").count().filter("count > 1").select("text_hash")
    )
    duplicates = find_exact_duplicates(
        prefilter_by_keys(
            texts, ["text_hash"], staged(duplicate_hashes, "shared-hashes")
        )
    )
    duplicate_bit = lit(1 << len(filters))
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("is_good"),
        bool_or(col("toxic") == 1).alias("is_toxic"),
    )
    return (
        evaluated.withColumn("rows", lit(1))
        .union(duplicates.select(*_ROW_KEY_COLUMNS, duplicate_bit, lit(0)))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(bit_or("failures").alias("failures"), F.sum("rows").alias("rows"))
        .join(label_flags, "doc_id", "left")
        .groupBy("part", "failures")
        .agg(
            F.sum("rows").alias("documents"),
            expr("sum(IF(is_good, rows, 0)) AS good"),
            expr("sum(IF(is_toxic, rows, 0)) AS toxic"),
        )
    )


def find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return rows that have the same ``text_hash`` and ``text`` as a row with a smaller id.

    Rows tied for the minimum id are not duplicates, and null ids never take part in a match.
    The right side of the semi-join is pre-aggregated to the minimum id per text, and the join key
    is salted, so a heavily duplicated text causes neither a join explosion nor a skewed task.
    """
    num_salts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = texts.withColumn("salt", pmod(xxhash64("doc_id"), lit(num_salts)))
    earliest = (
        salted.groupBy("text_hash", "text")
        .agg(F.min("doc_id").alias("doc_id"), collect_set("salt").alias("salts"))
        .select("text_hash", "text", "doc_id", explode("salts"))
        .toDF("earliest_hash", "earliest_text", "earliest_id", "earliest_salt")
    )
    is_duplicate = expr(
        "text_hash = earliest_hash AND salt = earliest_salt AND text = earliest_text"
        " AND earliest_id < doc_id"
    )
    # Never broadcast texts: duplicates compress so well that their on-disk size is misleading.
    return salted.join(earliest.hint("merge"), is_duplicate, "left_semi").drop("salt")


def evaluate_filter_orders(failure_counts: DataFrame, filter_letters: str) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops, of which
    ``good_lost`` are good and ``toxic_lost`` are toxic. ``redundant`` counts documents that fail
    the step's filter but were already removed, and ``unique_fails`` those that fail only this
    filter. ``shapley`` is the filter's total removals across all permutations, which equals its
    Shapley value times the number of permutations.
    """
    steps = []
    for order in permutations(filter_letters):
        bits = [1 << filter_letters.index(letter) for letter in order]
        steps += (
            {
                "order": "".join(order),
                "step": k + 1,
                "own": bit,
                "earlier": sum(bits[:k]),
            }
            for k, bit in enumerate(bits)
        )
    steps_schema = "array<struct<order string, step int, own int, earlier int>>"
    failures = col("failures")
    filter_bit = col("own")
    fails = failures.bitwiseAND(filter_bit) != 0
    already_removed = failures.bitwiseAND(col("earlier")) != 0
    # Among the filters a document fails, each comes first in the same number of permutations.
    removals = expr(
        f"documents * ({math.factorial(len(filter_letters))} DIV bit_count(failures))"
    )

    def sum_if(condition: Column, value: Column = col("documents")) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        failure_counts.repartition("part")
        .select("*", inline(from_json(lit(json.dumps(steps)), steps_schema)))
        .groupBy("part", col("order").alias("filter_order"), "step")
        .agg(
            sum_if(~fails & ~already_removed).alias("kept"),
            sum_if(fails & ~already_removed).alias("removed"),
            sum_if(fails & already_removed).alias("redundant"),
            sum_if(failures == filter_bit).alias("unique_fails"),
            sum_if(fails & ~already_removed, col("good")).alias("good_lost"),
            sum_if(fails & ~already_removed, col("toxic")).alias("toxic_lost"),
            sum_if(fails, removals).alias("shapley"),
        )
    )
