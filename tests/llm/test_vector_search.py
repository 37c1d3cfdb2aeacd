"""Tests for top-k search with a vector approximation file against a brute-force reference."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from axlewatch.llm.vector_search import (
    build_approximation_file,
    quantize_vectors,
    scan_span,
    top_inner_products,
)
from tests.llm.corpus import make_df, to_sorted_tuples, with_conflicting_columns


def make_vectors_df(spark, rows):
    df = make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return quantize_vectors(with_conflicting_columns(df))


def find_neighbors_brute_force(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in values]) for vec_id, values in rows
    ]
    neighbors = []
    for query_id, query in (row for row in vectors if row[0] % 10 == 0):
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], start=1)
        ]
    return neighbors


@pytest.mark.parametrize(("bits", "span_bytes"), [(1, 1 << 20), (6, 5_000)])
def test_search_matches_brute_force(spark, monkeypatch, bits, span_bytes):
    monkeypatch.setattr("axlewatch.llm.vector_search._SPAN_BYTES", span_bytes)
    rows = list(enumerate(np.random.default_rng(0).normal(size=(200, 12)).tolist()))
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 300)]
    rows += [
        *rows[10:12],
        (300, [0.0] * 12),
        (310, [9.0, -2.0]),
        (320, []),
        (-10, [1e6] * 13),
    ]
    invalid_rows = [
        (None, [1.0]),
        (400, None),
        (410, [None]),
        (420, [math.nan]),
        (430, [-math.inf]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *invalid_rows])
    index = build_approximation_file(vectors_df, bits, page_rows=40)
    neighbors_df = top_inner_products(
        index, vectors_df.filter("vec_id % 10 = 0"), k=5, block_rows=8
    )
    assert to_sorted_tuples(neighbors_df) == to_sorted_tuples(
        find_neighbors_brute_force(rows, 5)
    )


def test_vectors_pruned_by_cell_bounds_are_not_read(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(400, 12)).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = build_approximation_file(vectors_df, page_rows=40)
    ranking = [hit for hit in find_neighbors_brute_force(rows, 100) if hit[0] == 0]
    masked_vector = when(col("vec_id").isin([hit[2] for hit in ranking]), col("vector"))
    masked_index = replace(index, rows=index.rows.withColumn("vector", masked_vector))
    neighbors_df = top_inner_products(
        masked_index, vectors_df.filter("vec_id = 0"), k=5
    )
    assert to_sorted_tuples(neighbors_df) == ranking[:5]

    queries_df = vectors_df.selectExpr(
        "vec_id AS ticket", "0 block", "vec_id query_id", "vector query"
    )
    assert (
        len(scan_span(index.grid, index.rows.toArrow(), queries_df.toArrow(), k=1))
        < 400 * 10 / 2
    )


def test_supports_large_magnitudes_and_raises_only_on_int64_overflow(spark):
    rows = [(0, [1.0, 0.0]), (1, [2e7, 0.0]), (2, [1.4e14, 3e16]), (3, [-3e16, 0.0])]
    vectors_df = make_vectors_df(spark, rows)
    index = build_approximation_file(vectors_df)
    neighbors_df = top_inner_products(index, vectors_df.filter("vec_id = 0"), k=2)
    assert to_sorted_tuples(neighbors_df) == find_neighbors_brute_force(rows, 2)
    for query_id, k in ((0, 3), (1, 1)):
        with pytest.raises(PySparkException, match="a score does not fit 64 bits"):
            top_inner_products(
                index, vectors_df.filter(f"vec_id = {query_id}"), k
            ).collect()
    with pytest.raises(PySparkException, match="a component does not fit 64 bits"):
        make_vectors_df(spark, [(0, [1e30])]).collect()


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, []), (1, [])], [(0, [1.0]), (1, [-1.0])]]
)
def test_handles_fewer_than_k_rows(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    neighbors_df = top_inner_products(
        build_approximation_file(vectors_df), vectors_df.filter("vec_id = 0"), k=5
    )
    assert to_sorted_tuples(neighbors_df) == find_neighbors_brute_force(rows, 5)
