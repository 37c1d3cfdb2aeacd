"""Cluster near-duplicate documents with a chosen-path similarity join on word shingle sets.

Document text is never shuffled. The first scan reduces each text to a fingerprint and its tree
nodes, and identical sets are deduplicated. The second scan fetches full shingle sets only for
candidates that share a node.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from axlewatch.functions.rows import aggregate_for_skewed_join
from axlewatch.llm.batches import slice_batches
from axlewatch.llm.chosen_paths import find_spanning_edges
from axlewatch.llm.joins import filter_by_document_keys, prefilter_by_keys
from axlewatch.llm.path_forest import plan_forests
from axlewatch.llm.shingles import build_shingle_sets
from axlewatch.llm.text import text_hash, text_or_empty
from axlewatch.operators.components import connected_components
from axlewatch.sources.scratch import staged, compute_and_stage

_SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``threshold``.

    Every match is verified on the full sets. A pair exactly at the threshold is found with
    probability at least ``recall``, and more similar pairs with higher probability. Trees grow
    ``depth`` levels at a time until a node fits in ``leaf_sets`` slots, where a set takes one slot
    per 1,024 shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    depth: int = 5
    leaf_sets: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        if min(self.shingle_words, self.depth, self.leaf_sets) < 1:
            raise ValueError("shingle_words, depth and leaf_sets must be at least 1")


def cluster_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's minimum id) per row.

    Texts are compared in full regardless of length, and null or blank texts never match. Rows with
    duplicate or null ids are each clustered by their own text. ``component_id`` is null if every id
    in the cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(documents, settings).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles > 0, keeper.doc_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with nulls last. Ties between rows with the same id and
    text are broken arbitrarily. Rows with no words are always kept.
    """
    is_representative = expr(
        "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash"
    )
    duplicate_keys = (
        _cluster_documents(documents, settings)
        .filter("n_shingles > 0")
        .groupBy("doc_id", "text_hash", is_representative.alias("is_keeper"))
        .count()
        .filter("NOT is_keeper OR count > 1")
    )
    duplicate_keys = staged(duplicate_keys, "surplus")
    unique_documents = filter_by_document_keys(documents, duplicate_keys, "left_anti")
    repeated_representatives = duplicate_keys.filter("is_keeper")
    if repeated_representatives.isEmpty():
        return unique_documents
    deduplicated = (
        filter_by_document_keys(documents, repeated_representatives, "left_semi")
        .select("doc_id", text_hash().alias("text_hash"), struct("*").alias("row"))
        .dropDuplicates(["doc_id", "text_hash"])
    )
    return unique_documents.union(deduplicated.select("row.*"))


def _cluster_documents(documents: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and cluster representative (``keeper``)."""
    return compute_and_stage(
        documents.sparkSession,
        lambda: _run_similarity_join(documents, settings),
        "groups",
    )


def _run_similarity_join(
    documents: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    shingle_size = settings.shingle_words
    root_forest, split_forest = plan_forests(
        settings.threshold, settings.recall, settings.depth, settings.seed
    )
    texts = documents.select("doc_id", text_hash().alias("text_hash"), text_or_empty())

    def assign_nodes(shingle_sets: list[np.ndarray]) -> pa.Array:
        nodes = [
            root_forest.descend(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return pa.array(nodes, pa.list_(pa.int64()))

    fingerprints = staged(
        _with_shingle_fingerprints(
            texts, shingle_size, "nodes array<long>", assign_nodes
        ),
        "fingerprints",
    )
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    distinct_sets = (
        fingerprints.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min(sort_key).alias("keeper"), first("nodes").alias("nodes"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    distinct_sets = staged(distinct_sets, "sets")

    def serialize_shingles(shingle_sets: list[np.ndarray]) -> pa.Array:
        return pa.array([shingles.tobytes() for shingles in shingle_sets], pa.binary())

    def fetch_shingles(set_ids: DataFrame) -> DataFrame:
        requested_sets = staged(
            distinct_sets.drop("nodes").join(set_ids, "set_id", "left_semi"), "wanted"
        )
        keys = ["doc_id", "text_hash"]
        source_texts = prefilter_by_keys(
            texts, keys, requested_sets.select("keeper.*").select(*keys)
        )
        shingles_df = _with_shingle_fingerprints(
            source_texts, shingle_size, "shingles binary", serialize_shingles
        )
        shingles_df = shingles_df.select("fingerprint", "shingles").dropDuplicates(
            ["fingerprint"]
        )
        return shingles_df.join(requested_sets, "fingerprint").select(
            "set_id", "n_shingles", "shingles"
        )

    weight = ceil(col("n_shingles") / _SHINGLES_PER_PLACE) / settings.leaf_sets
    members = distinct_sets.select(
        "set_id", weight.alias("weight"), explode("nodes").alias("node")
    )
    threshold = Fraction(settings.threshold).limit_denominator(1_000_000)
    return _with_representatives(
        fingerprints,
        distinct_sets,
        find_spanning_edges(members, fetch_shingles, split_forest, threshold),
    )


def _with_representatives(
    fingerprints: DataFrame, distinct_sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Assign each row the minimum ``keeper`` in its shingle set's connected component."""
    components = connected_components(edges).toDF("set_id", "component")
    labelled_sets = distinct_sets.join(components, "set_id", "left").select(
        "fingerprint", "keeper", coalesce("component", "set_id").alias("component")
    )
    representatives = aggregate_for_skewed_join(
        labelled_sets, ["component"], F.min("keeper").alias("keeper")
    )
    clusters = labelled_sets.drop("keeper").join(representatives, "component")
    return fingerprints.join(clusters, "fingerprint", "left").select(
        "doc_id", "text_hash", "n_shingles", "keeper"
    )


def _with_shingle_fingerprints(
    texts: DataFrame,
    shingle_size: int,
    column_ddl: str,
    derive_column: Callable[[list[np.ndarray]], pa.Array],
) -> DataFrame:
    """Replace ``text`` with its shingle set's size, 128-bit fingerprint and one derived column."""
    added_fields = StructType.fromDDL(
        f"n_shingles long, fingerprint binary, {column_ddl}"
    )
    schema = StructType([*texts.drop("text").schema, *added_fields])
    column_names = schema.fieldNames()

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = list(build_shingle_sets(batch["text"], shingle_size))
            sizes = pa.array(map(len, shingle_sets), pa.int64())
            fingerprints = pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            )
            passthrough = batch.drop_columns("text").columns
            yield pa.record_batch(
                [*passthrough, sizes, fingerprints, derive_column(shingle_sets)],
                column_names,
            )

    return texts.mapInArrow(fingerprint_batches, schema)
