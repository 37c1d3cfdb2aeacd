"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document: each file holds the postings of a subset of documents, so they
are written without a shuffle and the most frequent term's posting list is spread across all files.
Within a file, postings are sorted by a hash bucket of the term (the ``shelf`` column), so a term's
postings fall in one contiguous range that Parquet's page index can locate directly. Everything runs
as DataFrame operations.
"""

from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
)

from axlewatch.functions.rows import any_of
from axlewatch.llm.joins import broadcast_if_small, prefilter_by_keys
from axlewatch.llm.text import text_hash, text_or_empty, tokenize_column
from axlewatch.sources.files import escape_glob_path
from axlewatch.sources.scratch import staged

DOCUMENT_KEY = ("doc_id", "text_hash")

# End-of-document sentinel, whose position gives the document length. No real word is empty.
_END_TERM = ""
_NUM_BUCKETS = 1 << 20
# With more buckets than this, nearly every page matches, so predicate pushdown would skip nothing.
_MAX_PUSHDOWN_BUCKETS = 200
# Spark pushes longer IN lists down to Parquet in a form that cannot skip pages between the values.
_BUCKETS_PER_IN_LIST = 10
# Term and bucket cardinality is too high for dictionary encoding, and increasing positions compress
# better without it.
_INDEX_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.enable.dictionary#term": "false",
    "parquet.enable.dictionary#shelf": "false",
    "parquet.enable.dictionary#position": "false",
}


class PositionalIndex(NamedTuple):
    """The stored tables of an index.

    ``postings`` has the ``term``, ``doc_id``, ``text_hash`` and ``position`` of every word.
    ``terms`` has each term's ``count``. ``lengths`` has ``n_words`` for every indexed row,
    including rows with no words.
    """

    postings: DataFrame
    terms: DataFrame
    lengths: DataFrame

    def lists_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings for each ``term`` in a stored table. May include false positives."""
        buckets = [
            row[0]
            for row in terms.select(_term_bucket())
            .distinct()
            .take(_MAX_PUSHDOWN_BUCKETS + 1)
        ]
        if len(buckets) > _MAX_PUSHDOWN_BUCKETS or "shelf" not in self.postings.columns:
            return prefilter_by_keys(self.postings, ["term"], terms).drop("shelf")
        predicates = (
            col("shelf").isin(*batch)
            for batch in batched(buckets, _BUCKETS_PER_IN_LIST)
        )
        return self.postings.filter(any_of(predicates)).drop("shelf")


def _term_bucket() -> Column:
    return F.hash("term").bitwiseAND(_NUM_BUCKETS - 1)


def write_index(documents: DataFrame, path: str, by_term: bool = True) -> None:
    """Build a :class:`PositionalIndex` of all documents and write it to a new directory.

    Sorting uses all the memory available to a task, and pays off when few terms are looked up at a
    time. With ``by_term=False`` the postings stay in input order, which does not affect results.
    """
    terms = concat(tokenize_column(text_or_empty()), array(lit(_END_TERM)))
    raw_postings = documents.select(
        "doc_id", text_hash().alias("text_hash"), terms.alias("terms")
    ).select(*DOCUMENT_KEY, posexplode_outer("terms").alias("position", "term"))
    output_df = (
        raw_postings.withColumn("shelf", _term_bucket()).sortWithinPartitions("shelf")
        if by_term
        else raw_postings
    )
    output_df.write.options(**_INDEX_WRITE_OPTIONS).parquet(f"{path}/postings")

    postings = documents.sparkSession.read.parquet(escape_glob_path(f"{path}/postings"))
    postings.groupBy("term").count().write.parquet(f"{path}/terms", compression="zstd")
    end_markers = postings.filter(col("term") == _END_TERM)
    lengths = end_markers.select(
        *DOCUMENT_KEY, col("position").cast("long").alias("n_words")
    )
    lengths.write.parquet(f"{path}/lengths", compression="zstd")


def read_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Load an index written by :func:`write_index`."""
    table_names = PositionalIndex._fields
    return PositionalIndex(
        *(
            spark.read.parquet(escape_glob_path(f"{path}/{name}"))
            for name in table_names
        )
    )


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slack: int = 0
) -> DataFrame:
    """Find every occurrence of each distinct ``phrase``, a string of terms joined by single spaces.

    An occurrence is anchored at a posting of the phrase's rarest term, with every other term at
    most ``slack`` words from its expected position. Zero slack means an exact phrase match. Returns
    ``doc_id``, ``text_hash``, ``phrase``, the ``first`` and ``last`` matched positions, and
    ``exact``. Rows with the same id and text are reported once.

    The posting lists of the two rarest terms are intersected first, so postings of more frequent
    terms are only needed for the remaining candidate documents.
    """
    plans = _plan_phrase_lookups(index, phrases)
    pair_keys = ["term", "partner", "gap"]

    rare_pairs = staged(plans.select(*pair_keys).distinct(), "rare-pairs")
    anchors = index.lists_of(rare_pairs.select("term")).join(
        broadcast_if_small(rare_pairs), "term"
    )
    partner_postings = index.lists_of(rare_pairs.selectExpr("partner AS term"))
    candidates = _probe_postings(partner_postings, anchors, "partner", slack).drop(
        "place", "shift"
    )
    candidates = staged(candidates.distinct(), "anchors")

    probes = (
        candidates.join(plans, pair_keys)
        .select(
            *DOCUMENT_KEY, "plan", "position", size("terms").alias("length"), "terms"
        )
        .select("*", inline("terms"))
        .drop("terms")
    )
    postings = index.lists_of(plans.select(explode("terms.term").alias("term")))
    postings = prefilter_by_keys(
        postings, DOCUMENT_KEY, candidates.select(*DOCUMENT_KEY)
    )
    matches = _probe_postings(postings, probes, "term", slack)

    occurrence_keys = [*DOCUMENT_KEY, "plan", "position", "length"]
    if slack:
        nearest = min_by(struct("place", "shift"), struct(F.abs("shift"), "shift"))
        matches = matches.groupBy(*occurrence_keys, "gap").agg(nearest.alias("nearest"))
        matches = matches.select(*occurrence_keys, "nearest.*")
    return (
        matches.groupBy(*occurrence_keys)
        .agg(
            count("*").alias("matched"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            bool_and(col("shift") == 0).alias("exact"),
        )
        .filter("matched = length")
        .join(plans.select("plan", "phrase"), "plan")
        .select(*DOCUMENT_KEY, "phrase", "first", "last", "exact")
    )


def _plan_phrase_lookups(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """Return each phrase's rarest ``term``, next rarest (``partner``) and the ``gap`` between them.

    ``terms`` lists every term with its offset from the rarest, and ``plan`` is a surrogate key for
    the phrase. Phrases with a term that is not in the corpus are dropped.
    """
    terms = (
        phrases.filter(col("phrase") != "")
        .select("phrase")
        .distinct()
        .select("phrase", posexplode(split("phrase", " ")).alias("offset", "term"))
    )
    term_counts = prefilter_by_keys(index.terms, ["term"], terms.select("term"))
    ranked_terms = sort_array(collect_list(struct("count", "term", "offset")))
    gaps_sql = "transform(ranked, t -> struct(t.term AS term, t.offset - ranked[0].offset AS gap))"
    plans = (
        terms.join(
            broadcast_if_small(staged(term_counts, "term-counts")), "term", "left"
        )
        .groupBy("phrase")
        .agg(ranked_terms.alias("ranked"))
        .filter("ranked[0].count IS NOT NULL")
        .selectExpr("phrase", f"{gaps_sql} AS terms")
        .withColumn("second", expr("terms[least(1, size(terms) - 1)]"))
        .selectExpr(
            "phrase",
            "terms",
            "terms[0].term AS term",
            "second.term AS partner",
            "second.gap",
        )
    )
    return staged(
        plans.withColumn("plan", monotonically_increasing_id()), "phrase-plans"
    )


def _probe_postings(
    postings: DataFrame, probes: DataFrame, term_column: str, slack: int
) -> DataFrame:
    """Return the probes whose term occurs in their document within ``slack`` of ``position + gap``.

    Adds the matched position (``place``) and its offset from the expected position (``shift``).
    """
    prefixed_postings = postings.select(
        *(col(name).alias(f"posted_{name}") for name in postings.columns)
    )
    shift = explode(sequence(lit(-slack), lit(slack)))
    expanded_probes = probes.withColumn("shift", shift).withColumn(
        "place", expr("position + gap + shift")
    )
    join_conditions = [
        col("doc_id").eqNullSafe(col("posted_doc_id")),
        col("text_hash") == col("posted_text_hash"),
        col("place") == col("posted_position"),
        col(term_column) == col("posted_term"),
    ]
    return expanded_probes.join(prefixed_postings, join_conditions, "left_semi")
