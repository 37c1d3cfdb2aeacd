"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from axlewatch.llm.joins import filter_by_document_keys
from axlewatch.llm.positional_index import (
    DOCUMENT_KEY,
    PositionalIndex,
    find_phrases,
    read_index,
    write_index,
)
from axlewatch.llm.text import text_or_empty, tokenize_column
from axlewatch.sources.scratch import scratch_folder, staged, compute_and_stage

WINDOW_WORDS = 10


def build_benchmark_ngrams(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each distinct ``width``-word n-gram of an item's ``text``.

    A shorter item produces a single n-gram, and an item without words produces none.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, width), " ")
    )
    return (
        benchmark.select("item_id", tokenize_column(text_or_empty()).alias("words"))
        .select("item_id", explode(ngrams).alias("phrase"))
        .filter(col("phrase") != "")
        .distinct()
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Find where each document matches an n-gram of a benchmark item (``item_id``, ``text``).

    Words may be up to ``slack`` positions from their expected position. Returns one row per input
    row: ``doc_id``, ``n_words``, the sorted matching ``item_ids``, and ``spans``, the 0-based
    ``first`` and ``last`` word positions of each range covered by matches. ``exact_item_ids`` and
    ``exact_spans`` are the equivalents for exact matches only.

    Rows with duplicate or null ids are each evaluated on their own text. Null text has no words.
    An item with a null id contributes spans but is not listed, and duplicate items are listed once.
    Texts are never truncated and other columns are ignored. Empty input produces no rows, and an
    empty benchmark produces no spans.
    """
    return _search_temporary_index(documents, benchmark, width, slack).drop("text_hash")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a span, preserving all columns."""
    contaminated = _search_temporary_index(documents, benchmark, width, slack).filter(
        size("spans") > 0
    )
    return filter_by_document_keys(documents, contaminated, "left_anti")


def _search_temporary_index(
    documents: DataFrame, benchmark: DataFrame, width: int, slack: int
) -> DataFrame:
    """Build and search a temporary index that is deleted once the result is materialized."""
    spark = documents.sparkSession

    def build_and_search_index() -> DataFrame:
        path = f"{scratch_folder(spark, 'index')}/tables"
        # Skip ordering by term: a single search for thousands of terms reads every page anyway.
        write_index(documents, path, by_term=False)
        return find_contamination_in_index(
            read_index(spark, path), benchmark, width, slack
        )

    return compute_and_stage(spark, build_and_search_index, "overlaps")


def find_contamination_in_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Like :func:`find_contamination`, but search a reusable index and also return ``text_hash``."""
    ngrams = staged(build_benchmark_ngrams(benchmark, width), "windows")
    matches = staged(find_phrases(index, ngrams, slack), "occurrences")
    document_key = struct(*DOCUMENT_KEY).alias("document")

    def aggregate_by_document(occurrences: DataFrame) -> DataFrame:
        matched_items = (
            occurrences.select(document_key, "phrase")
            .distinct()
            .join(ngrams, "phrase")
            .groupBy("document")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        spans = _spans(occurrences.select(document_key, "first", "last"))
        return staged(matched_items.join(spans, "document"), "hits")

    all_hits = aggregate_by_document(matches)
    exact_hits = aggregate_by_document(matches.filter("exact")) if slack else all_hits
    array_cols = ["item_ids", "spans", "exact_item_ids", "exact_spans"]
    return (
        index.lengths.select(document_key, "n_words")
        .join(all_hits, "document", "left")
        .join(exact_hits.toDF("document", *array_cols[2:]), "document", "left")
        .select(
            "document.*",
            "n_words",
            *(coalesce(c, array()).alias(c) for c in array_cols),
        )
    )


def _spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans."""
    window = Window.partitionBy("document").orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn(
            "opens", coalesce(col("first") > prev_max_end + 1, lit(True))
        )
        .withColumn("span", count_if("opens").over(window))
        .groupBy("document", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("document")
        .agg(sort_array(collect_list(struct("first", "last"))).alias("spans"))
    )
