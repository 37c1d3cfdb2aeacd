"""Detect licenses with an exact set-containment join of text blocks and notice templates.

Candidate filtering follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Texts are read once and never shuffled, and everything runs as column expressions.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from axlewatch.llm.joins import create_literal_table
from axlewatch.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from axlewatch.llm.text import text_or_empty, tokenize_column, tokenize_string
from axlewatch.sources.scratch import staged

Templates = Sequence[tuple[str, str]]

# Matches a newline after a sentence or before a blank line, so wrapped sentences are not split.
BLOCK_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"
CONTAINMENT_THRESHOLD = 0.85


def find_matching_blocks(
    documents: DataFrame,
    templates: Templates = LICENSE_NOTICES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Find blocks that contain at least a ``threshold`` fraction of a template's distinct words.

    Templates are (label, text) pairs; a template with no words never matches. Returns ``doc_id``,
    ``block`` and ``template`` (both 0-based), ``label``, ``overlap``, ``containment`` and
    ``wording``. ``wording`` is the fraction of the template's distinct bigrams found in the block,
    or 1 for a single-word template. It distinguishes real notices from coincidental word overlap.
    Duplicate rows produce duplicate matches, and null or empty text produces none.
    """
    matches = _join_templates(
        _preprocess_documents(documents, templates, {}), templates, threshold
    )
    return matches.drop("row", "shared", "uses")


def scan_licenses(
    documents: DataFrame,
    templates: Templates = LICENSE_NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Find license name mentions and license notices in each document.

    Returns one row per input row: ``doc_id``, ``n_words`` and two sorted arrays, which are empty
    for null or empty text. ``mentions`` holds the 0-based ``word`` offset and ``label`` of every
    occurrence of a license name. ``notices`` holds the ``block``, ``label``, ``containment`` and
    ``wording`` of each match from :func:`find_matching_blocks`, unless higher-ranked matches in the
    block cover all its words, as an LGPL notice does for the GPL. Matches are ranked by highest
    containment, then largest overlap, then template order. Texts are never truncated. Null and
    duplicate ids pass through, other columns are ignored, and empty input produces empty output.
    """
    preprocessed = _preprocess_documents(documents, templates, names)
    sort_keys = ["containment", "overlap", -col("template")]
    match = struct(*sort_keys, "label", "wording", "shared", "uses")
    notices = (
        _join_templates(preprocessed, templates, threshold)
        .groupBy("row", "block")
        .agg(sort_array(collect_list(match), asc=False).alias("matches"))
        .select("row", "block", inline(_drop_redundant_matches(col("matches"))))
        .select(
            "row", struct("block", "label", "containment", "wording").alias("notice")
        )
        .groupBy("row")
        .agg(sort_array(collect_list("notice")).alias("notices"))
    )
    return preprocessed.join(notices, "row", "left").select(
        "doc_id", "n_words", "mentions", coalesce("notices", array()).alias("notices")
    )


def _drop_redundant_matches(matches: Column) -> Column:
    """Drop a block's matches whose words are covered by others. Input must be sorted best first.

    Each match greedily consumes as many complete sets of its words as remain. A match that gets
    none is still kept if it has an uncovered word, since two notices may share a "licensed under".
    """

    def allocate_occurrences(acc: Column, match: Column) -> Column:
        def count_remaining(word: Column, occurrences: Column) -> Column:
            overlapping = F.filter(
                acc, lambda other: array_contains(other["shared"], word)
            )
            return aggregate(
                overlapping,
                occurrences,
                lambda remaining, other: remaining - other["copies"],
            )

        num_copies = array_min(
            zip_with(match["shared"], match["uses"], count_remaining)
        )
        updated = array_append(acc, match.withField("copies", num_copies))
        return F.filter(updated, lambda x: x["copies"] > 0)

    def append_if_uncovered(acc: Column, match: Column) -> Column:
        uncovered_words = array_except(match["shared"], flatten(acc["shared"]))
        return when(size(uncovered_words) > 0, array_append(acc, match)).otherwise(acc)

    matches = transform(matches, lambda match: match.withField("copies", lit(0)))
    allocated_matches = aggregate(matches, F.slice(matches, 1, 0), allocate_occurrences)
    return aggregate(matches, allocated_matches, append_if_uncovered)


def _preprocess_documents(
    documents: DataFrame, templates: Templates, names: Mapping[str, str]
) -> DataFrame:
    """Assign row ids, find license mentions, and reduce each block to the template vocabulary.

    Each run of out-of-vocabulary words after a template word collapses to one empty string.
    """
    vocabulary = sorted(
        {word for _, text in templates for word in tokenize_string(text)}
    )
    blocks = transform(split(text_or_empty(), BLOCK_BREAK_PATTERN), tokenize_column)

    def mask_unknown_words(block: Column) -> Column:
        return transform(
            block, lambda word: when(word.isin(vocabulary), word).otherwise("")
        )

    def collapse_blanks(block: Column) -> Column:
        return F.filter(
            block, lambda word, index: (word != "") | (get(block, index - 1) != "")
        )

    preprocessed = (
        documents.select("doc_id", blocks.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _find_license_mentions(col("words"), names).alias("mentions"),
            transform(transform("blocks", mask_unknown_words), collapse_blanks).alias(
                "blocks"
            ),
        )
    )
    return staged(preprocessed, "license-blocks")


def _find_license_mentions(words: Column, names: Mapping[str, str]) -> Column:
    empty_array = array().cast("array<struct<word: long, label: string>>")

    def find_mentions(name: list[str], label: str) -> Column:
        def match_at(word: Column, index: Column) -> Column:
            is_start = (word == name[0]) & (
                F.slice(words, index + 1, len(name)) == lit(name)
            )
            mention = struct(
                index.cast("long").alias("word"), lit(label).alias("label")
            )
            return when(is_start, mention)

        mentions = array_compact(transform(words, match_at))
        return when(array_contains(words, name[0]), mentions).otherwise(empty_array)

    tokenized_names = [(tokenize_string(name), label) for name, label in names.items()]
    return sort_array(
        concat(
            empty_array,
            *(find_mentions(name, label) for name, label in tokenized_names if name),
        )
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template words by the number of corpus blocks containing them, rarest first."""
    block_words = blocks.select(explode(array_distinct("written")))
    counts = dict(block_words.groupBy("col").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _get_bigrams(template: str) -> list[str]:
    """Return the template's distinct bigrams, or its only word, each padded with spaces."""
    words = tokenize_string(template)
    return sorted(
        {f" {' '.join(words[i : i + 2])} " for i in range(max(len(words) - 1, 1))}
    )


def _join_templates(
    preprocessed: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the containment threshold must be above 0 and at most 1")
    blocks = preprocessed.select(
        "row", "doc_id", posexplode("blocks").alias("block", "written")
    )
    word_sets = [set(tokenize_string(text)) for _, text in templates]
    sorted_vocabulary = _sort_by_block_frequency(blocks, set().union(*word_sets))

    # Prefix filter: a block with none of a template's rarest words cannot meet the minimum overlap.
    prefix_rows = []
    for template_id, ((label, text), word_set) in enumerate(
        zip(templates, word_sets, strict=True)
    ):
        template_words = [word for word in sorted_vocabulary if word in word_set]
        min_overlap = math.ceil(Fraction(str(threshold)) * len(template_words))
        for position, word in enumerate(
            template_words[: len(template_words) - min_overlap + 1]
        ):
            prefix_rows.append(
                (
                    word,
                    position,
                    template_id,
                    label,
                    template_words,
                    min_overlap,
                    _get_bigrams(text),
                )
            )
    prefix_index = create_literal_table(
        preprocessed.sparkSession,
        prefix_rows,
        "word string, place int, template int, label string, wanted array<string>, needed int, "
        "pairs array<string>",
    )
    prefix_words = sorted({row[0] for row in prefix_rows})
    probes = (
        blocks.filter(exists("written", lambda word: word.isin(prefix_words)))
        .withColumn(
            "words",
            array_intersect(split(lit(" ".join(sorted_vocabulary)), " "), "written"),
        )
        .select("*", posexplode_outer("words").alias("position", "word"))
    )

    length_filter = size("words") >= col("needed")
    positional_filter = expr(
        "least(size(words) - position, size(wanted) - place) >= needed"
    )
    shared_words = array_intersect("wanted", "words")

    def count_occurrences(word: Column) -> Column:
        return size("written") - size(array_remove("written", word))

    block_text = concat(lit(" "), array_join("written", " "), lit(" "))
    matched_bigrams = F.filter("pairs", lambda bigram: block_text.contains(bigram))

    return (
        probes.join(broadcast(prefix_index), "word")
        .filter(length_filter & positional_filter)
        # The join emits a pair once per shared prefix word; deduplicate by keeping the rarest.
        .filter(
            (get(shared_words, 0) == col("word"))
            & (size(shared_words) >= col("needed"))
        )
        .select(
            "row",
            "doc_id",
            "block",
            "template",
            "label",
            size(shared_words).alias("overlap"),
            (size(shared_words) / size("wanted")).alias("containment"),
            (size(matched_bigrams) / size("pairs")).alias("wording"),
            shared_words.alias("shared"),
            transform(shared_words, count_occurrences).alias("uses"),
        )
    )
