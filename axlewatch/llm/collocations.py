"""Collocation mining: find phrases whose words strongly co-occur."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from axlewatch.llm.suffix_forest import LEAVES_PER_GROUP, count_phrases
from axlewatch.sources.scratch import staged

MAX_SCORE = 1_000_000

_SCORE_COLUMNS = ("phrase", "a", "l", "r", "n", "score")


@dataclass(frozen=True)
class CollocationSettings:
    """Thresholds and limits for collocation mining.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is dropped
    as a fragment if a longer candidate contains it and occurs at least ``fragment_percent`` percent
    as often. ``leaves_per_group`` bounds memory per task and does not affect results.
    """

    max_words: int = 4
    min_count: int = 30
    fragment_percent: int = 80
    per_language: int = 2_000
    leaves_per_group: int = LEAVES_PER_GROUP


def mine_collocations(
    documents: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top rows of :func:`score_collocations` per language, with a 1-based ``rank``.

    Score ties are broken by descending frequency, then by UTF-8 byte order. Input is handled as in
    :func:`~axlewatch.llm.suffix_forest.count_phrases`: texts are never truncated, null text is
    empty, duplicate rows all count, and a null ``lang`` becomes ``und``. Other columns are ignored.
    Empty input, or a language without candidates, produces no rows.
    """
    counts = count_phrases(
        documents, settings.max_words, settings.min_count, settings.leaves_per_group
    )
    counts = staged(counts, "phrase-counts")
    scored = _find_weakest_splits(counts, settings)
    k = settings.per_language
    # Languages may be skewed, so take the top k per salted bucket first, sized to balance both stages.
    n_buckets = math.isqrt(counts.count() // k) + 1
    bucket_top_k = _select_top_k(
        scored, k, "lang", pmod(xxhash64("phrase"), lit(n_buckets))
    )
    # Join the totals last; joining earlier would shuffle all buckets of a language into one task.
    return _with_language_totals(_select_top_k(bucket_top_k, k, "lang"), counts).select(
        "lang", "rank", *_SCORE_COLUMNS
    )


def score_collocations(
    counts: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Score each non-fragment candidate in materialized phrase counts by its weakest split.

    ``a`` is the count of the ``phrase``, ``l`` and ``r`` the counts of its left and right parts, and
    ``n`` the total word count of its ``lang``. ``score`` is the Dice coefficient ``2a / (l + r)`` in
    integer millionths. Ties go to the leftmost split. All arithmetic is exact.
    """
    return _with_language_totals(_find_weakest_splits(counts, settings), counts).select(
        "lang", *_SCORE_COLUMNS
    )


def _with_language_totals(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    return phrases.join(
        counts.filter("length = 0").selectExpr("lang", "count AS n"), "lang"
    )


def _find_weakest_splits(counts: DataFrame, settings: CollocationSettings) -> DataFrame:
    candidates = counts.filter("length >= 2").select(
        "lang",
        "phrase",
        "length",
        col("count").alias("a"),
        split("phrase", " ").alias("words"),
    )
    length, split_pos = col("length"), col("cut")

    def alias_counts(phrase_col: str, count_col: str) -> DataFrame:
        return counts.select("lang", "phrase", "count").toDF(
            "lang", phrase_col, count_col
        )

    score = call_function(
        "div", _to_decimal("a") * (2 * MAX_SCORE), _to_decimal("l") + _to_decimal("r")
    )
    return (
        candidates.join(
            _find_fragments(candidates, settings), ["lang", "phrase"], "left_anti"
        )
        .withColumn("cut", explode(sequence(lit(1), length - 1)))
        .withColumns(
            {
                "left": _subphrase(1, split_pos),
                "right": _subphrase(split_pos + 1, length),
            }
        )
        .join(alias_counts("left", "l"), ["lang", "left"])
        .join(alias_counts("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _to_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(20, 0)")


def _subphrase(start: Column | int, n_words: Column | int) -> Column:
    return array_join(F.slice("words", start, n_words), " ")


def _find_fragments(candidates: DataFrame, settings: CollocationSettings) -> DataFrame:
    subphrases = (
        when(
            col("length") >= max(n_words + 1, start + n_words - 1),
            _subphrase(start, n_words),
        )
        for n_words in range(2, settings.max_words + 1)
        for start in range(1, settings.max_words - n_words + 2)
    )
    return (
        candidates.select(
            "lang", explode(array_compact(array(*subphrases))).alias("phrase"), "a"
        )
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
        .join(candidates, ["lang", "phrase"])
        .filter(
            _to_decimal("longer") * 100 >= _to_decimal("a") * settings.fragment_percent
        )
        .select("lang", "phrase")
    )


def _select_top_k(
    scored: DataFrame, k: int, *partition_cols: Column | str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), desc("a"), "phrase"
    )
    ranked = scored.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
    return ranked.withColumn("rank", col("rank").cast("long"))
