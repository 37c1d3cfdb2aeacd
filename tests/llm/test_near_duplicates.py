"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from axlewatch.llm import chosen_paths
from axlewatch.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from axlewatch.llm.path_forest import plan_forests
from axlewatch.llm.shingles import build_shingle_sets, cluster_similar_sets
from tests.llm.corpus import documents, make_df, to_sorted_tuples, lower, generate_words


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def merge_groups(groups: list[int], a: int, b: int) -> list[int]:
    target_group, source_group = sorted((groups[a], groups[b]))
    return [target_group if group == source_group else group for group in groups]


def find_group_representatives(sets: list[set], threshold: Fraction) -> list[int]:
    groups = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            groups = merge_groups(groups, a, b)
    return groups


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = words.copy()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_words(rng, 1)[0]
    return words


def generate_test_texts() -> list[str | None]:
    """Generate a dense cluster near the threshold, a long edit chain, templated texts and edge cases."""
    rng = random.Random(1)
    base = generate_words(rng, 120)
    passage = generate_words(rng, 70)
    chain = [generate_words(rng, 90)]
    dense_cluster = [
        apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(90)
    ]
    dense_cluster += [apply_random_edits(rng, words, 2) for words in dense_cluster[:40]]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    templated = [passage + generate_words(rng, rng.randint(3, 40)) for _ in range(120)]
    long_doc = generate_words(rng, 30_000)
    texts = [
        " ".join(words)
        for words in (*dense_cluster, *chain, *templated, long_doc, long_doc[2000:])
    ]
    return [
        *texts,
        None,
        "",
        " \n",
        "One",
        "one ",
        "ONE\ttwo",
        "one two",
        "É a b",
        "é a b",
    ]


@pytest.mark.parametrize("leaf_sets", [1024, 16])
def test_clusters_match_brute_force(spark, leaf_sets):
    texts = generate_test_texts()
    sets = [shingles(text, 3) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        find_group_representatives(sets, Fraction(85, 100)),
    )
    settings = SimilaritySettings(shingle_words=3, threshold=0.85, leaf_sets=leaf_sets)
    result_df = cluster_near_duplicates(documents(spark, enumerate(texts)), settings)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def find_dense_node_links(spark, texts: list[str]) -> tuple[list, DataFrame]:
    """Return the edges and tiles from dense-node handling alone, without leaf comparisons."""
    rows = [
        (n, len(s), s.tobytes())
        for n, s in enumerate(build_shingle_sets(pa.array(texts), 3))
    ]
    sets_df = make_df(
        spark, rows, set_id=pa.int64(), n_shingles=pa.int64(), shingles=pa.binary()
    )
    dense_df = sets_df.selectExpr("0L AS node", "set_id", "1D / 8 AS weight")
    threshold = Fraction(85, 100)
    dense_edges_df, tiles_df = chosen_paths._link_dense_nodes(
        dense_df, sets_df, threshold
    )
    edges_df = dense_edges_df.union(
        chosen_paths._compare_within_cells(tiles_df, sets_df, threshold)
    )
    return edges_df.select("a", "b").collect(), tiles_df


def test_dense_node_components_match_brute_force(spark):
    texts = generate_test_texts()[:280]
    groups = list(range(len(texts)))
    for a, b in find_dense_node_links(spark, texts)[0]:
        groups = merge_groups(groups, a, b)
    assert groups == find_group_representatives(
        [shingles(text, 3) for text in texts], Fraction(85, 100)
    )


def test_pages_sharing_only_a_template_produce_no_candidate_pairs(spark):
    rng = random.Random(8)
    template = generate_words(rng, 90)
    texts = [
        " ".join(template + generate_words(rng, rng.randint(12, 16)))
        for _ in range(200)
    ]
    edges, tiles_df = find_dense_node_links(spark, texts)
    assert edges == [] and tiles_df.isEmpty()


def test_clustering_within_cell_matches_brute_force():
    rng = random.Random(2)
    sets = [set(rng.sample(range(24), rng.randint(14, 20))) for _ in range(60)]
    arrays = [np.array(sorted(members), np.uint64) for members in sets]
    for threshold in (Fraction(3, 4), Fraction(4, 5), Fraction(17, 20), Fraction(1)):
        assert cluster_similar_sets(
            arrays, threshold
        ).tolist() == find_group_representatives(sets, threshold)


@pytest.mark.parametrize("rounds", [0, 3])
def test_pairs_at_threshold_collide_at_target_recall(rounds):
    forest, refinement_forest = plan_forests(
        threshold=0.8, recall=0.95, depth=5, seed=0
    )
    num_collisions = 0
    for tokens in np.random.default_rng(0).integers(0, 2**64, (600, 100), np.uint64):
        left, right = tokens[:90], tokens[10:]
        nodes = set(forest.descend(left).tolist()) & set(forest.descend(right).tolist())
        for _ in range(rounds):
            shared_children = [
                np.intersect1d(
                    *(refinement_forest.descend(s, n) for s in (left, right))
                )
                for n in nodes
            ]
            nodes = {node for children in shared_children for node in children.tolist()}
        num_collisions += bool(nodes)
    assert num_collisions >= 0.93 * 600


def test_keeps_one_row_per_duplicate_cluster(spark):
    text_a, text_b, text_c = (
        " ".join(generate_words(random.Random(seed), 80)) for seed in range(3)
    )
    expected = [(2, text_a), (2, text_b), (None, text_c), (8, None), (8, None), (9, "")]
    duplicates = [
        (2, text_a),
        (5, f"{text_a} more"),
        (None, text_a),
        (None, text_c),
        (7, text_b.upper()),
    ]
    documents_df = documents(spark, duplicates + expected)
    result_df = drop_near_duplicates(documents_df)
    assert result_df.dtypes == documents_df.dtypes
    assert to_sorted_tuples(result_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
