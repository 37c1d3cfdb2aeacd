"""Exact top-k inner product search using a vector-approximation file (VA-file).

Follows Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998). Distance is the negated score, so
ascending order of distance lower bound is equivalent to descending order of score upper bound.
Vectors are hash-partitioned into pages and queries into blocks. Each task scans the quantized cells
of a span of pages for one block, pruning rows with a running bound on each query's k-th score.
Exact vectors are fetched only for the remaining candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from axlewatch.llm.batches import as_list, find_run_starts
from axlewatch.llm.joins import prefilter_by_keys
from axlewatch.sources.scratch import staged

_LEAST_SCORE = -(2**63) + 1
_MOST_SCORE = 2**63 - 1
_OVERFLOW_MESSAGE = "does not fit 64 bits; choose a smaller scale"
# Approximate bytes scanned per task, and the per-row overhead of the identifier columns.
_SPAN_BYTES, _ROW_BYTES = 48 * 1024 * 1024, 48
# Relative margin added to the bounds, well above their floating-point error.
_ROUNDING_TOLERANCE = 1e-9
# Sentinel row number for a page with too many candidates to list individually.
_WHOLE_PAGE = -1


def quantize_vectors(df: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` value to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors are
    never dropped for their magnitude: a scaled component that overflows 64 bits raises an error.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = raise_error(f"a component {_OVERFLOW_MESSAGE}")
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).when(
            is_finite(x), overflow_error
        )

    def is_finite(x: Column) -> Column:
        return F.abs(x) < math.inf

    valid_df = df.filter(col("vec_id").isNotNull() & forall("embedding", is_finite))
    vector = transform("embedding", quantize_component).alias("vector")
    return valid_df.select(col("vec_id").cast("long"), vector)


class QuantizationGrid:
    """Cell ``c`` of dimension ``d`` holds the integers in ``[marks[d, c], marks[d, c + 1])``."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the vectors as matrix rows, zero-padded or truncated to the grid's dimensions."""
        lengths = pc.list_value_length(vectors).to_numpy()
        width = max(len(self.marks), lengths.max(initial=0))
        padded = np.zeros((len(lengths), width), np.int64)
        padded[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return padded[:, : len(self.marks)]

    def cells(self, vectors: pa.Array) -> list[bytes]:
        """Encode each vector as one cell index per dimension."""
        values = self.matrix(vectors)
        cells = np.empty(values.shape, np.uint8)
        for dimension, marks in enumerate(self.marks):
            cells[:, dimension] = marks[1:-1].searchsorted(
                values[:, dimension], "right"
            )
        return [row.tobytes() for row in cells]

    def bounds(self, page: pa.Table, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query against each vector in a page."""
        cells = np.frombuffer(
            b"".join(as_list(page["cells"].combine_chunks())), np.uint8
        )
        cells = cells.reshape(len(page), len(self.marks)).astype(np.intp)
        dimensions = np.arange(len(self.marks))
        marks = self.marks.astype(float)
        low = marks[dimensions, cells]
        high = marks[dimensions, cells + 1] - 1
        radius = (high - low) / 2 + _ROUNDING_TOLERANCE * (np.abs(low) + np.abs(high))

        queries = self.matrix(block["query"]).astype(float)
        midpoint = queries @ ((low + high) / 2).T
        margin = np.abs(queries) @ radius.T
        midpoint[block["query_id"].to_numpy()[:, None] == page["vec_id"].to_numpy()] = (
            -np.inf
        )
        return midpoint - margin, np.add(midpoint, margin, out=midpoint)


@dataclass(frozen=True)
class ApproximationFile:
    """Stored index rows (``vec_id``, ``row``, ``page``, ``cells``, ``vector``) and their grid."""

    rows: DataFrame
    grid: QuantizationGrid
    pages: int
    page_rows: int


def build_approximation_file(
    vectors: DataFrame, bits: int = 6, page_rows: int = 4096
) -> ApproximationFile:
    """Index :func:`quantize_vectors` output with ``2 ** bits`` equal-frequency cells per dimension.

    Cells and vectors are separate Parquet columns, so scanning the cells does not read the vectors.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has from 1 to 8 bits")
    quantiles = [cell / 2**bits for cell in range(1, 2**bits)]
    # Extend the outer cells so the grid covers zero, since shorter vectors are zero-padded.
    marks = concat(
        array(least(F.min("col"), lit(0))),
        percentile_approx("col", quantiles, 1000),
        array(greatest(F.max("col"), lit(0)) + 1),
    )
    mark_rows = sorted(
        vectors.select(posexplode("vector")).groupBy("pos").agg(marks).collect()
    )
    grid = QuantizationGrid(
        np.array([row[1] for row in mark_rows], np.int64).reshape(-1, 2**bits + 1)
    )
    num_pages = max(1, math.ceil(vectors.count() / page_rows))

    @arrow_udf("binary")
    def encode_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(grid.cells(batch), pa.binary())

    index_df = vectors.select("vec_id", "vector", encode_cells("vector").alias("cells"))
    index_df = index_df.withColumn("row", monotonically_increasing_id())
    index_df = index_df.withColumn("page", _hash_bucket(col("row"), num_pages))
    return ApproximationFile(
        staged(index_df, "approximations"), grid, num_pages, page_rows
    )


def top_inner_products(
    index: ApproximationFile, queries: DataFrame, k: int, block_rows: int = 512
) -> DataFrame:
    """Find the top ``k`` matches for each query (``vec_id``, ``vector``), excluding its own id.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``, with all matches if
    there are fewer than ``k``. Ties go to the smaller id. Neither queries nor indexed rows are
    deduplicated. Shorter vectors are zero-padded, and other columns are ignored. The result is
    empty if there are no queries or indexed rows. An error is raised only if a score that belongs
    in the result overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = queries.selectExpr("vec_id AS query_id", "vector AS query")
    query_df = staged(
        query_df.withColumn("ticket", monotonically_increasing_id()), "queries"
    )
    num_blocks = max(1, math.ceil(query_df.count() / block_rows))
    query_df = query_df.withColumn("block", _hash_bucket(col("ticket"), num_blocks))

    candidates = staged(_find_candidates(index, query_df, num_blocks, k), "candidates")
    candidates = _consolidate_full_page_reads(candidates, block_rows)
    page_queries = candidates.drop("rows", "whole").join(
        query_df.drop("block"), "ticket"
    )
    grid = index.grid
    scored = _cogroup_by_tile(
        _fetch_candidate_rows(index, candidates), page_queries, "page"
    ).applyInArrow(
        lambda page, block: _score_in_bound_order(grid, page, block, k),
        "ticket long, query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("ticket").orderBy(desc("score"), "vec_id")
    ranked = scored.select(
        "query_id", row_number().over(rank_window), "vec_id", "score"
    )
    top_k = ranked.toDF("query_id", "rank", "vec_id", "score").filter(col("rank") <= k)
    valid_score = when(col("score") >= _LEAST_SCORE, col("score"))
    return top_k.withColumn(
        "score", valid_score.otherwise(raise_error(f"a score {_OVERFLOW_MESSAGE}"))
    )


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _cogroup_by_tile(index_df: DataFrame, query_df: DataFrame, partition_col: str):
    left, right = (
        df.toDF(*df.columns).groupBy(partition_col, "block")
        for df in (index_df, query_df)
    )
    return left.cogroup(right)


def _find_candidates(
    index: ApproximationFile, query_df: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Scan the cells to compute each query's ``floor``, a lower bound on its k-th best score.

    Returns ``ticket``, ``block``, ``floor``, and each ``page`` with the ``rows`` that may reach the
    floor. ``whole`` requests a full page read if there are more than ``k``, e.g. due to duplicates.
    """
    grid = index.grid
    pages_per_span = max(
        1, _SPAN_BYTES // (index.page_rows * (len(grid.marks) + _ROW_BYTES))
    )
    num_spans = math.ceil(index.pages / pages_per_span)
    cells = index.rows.drop("vector").withColumn("span", col("page") % num_spans)
    bounds = _cogroup_by_tile(
        cells.withColumn("block", _explode_range(num_blocks)),
        query_df.withColumn("span", _explode_range(num_spans)),
        "span",
    ).applyInArrow(
        lambda span, block: scan_span(grid, span, block, k),
        "ticket long, block long, page long, sure array<double>, "
        "row array<long>, ceiling array<double>",
    )
    bounds = staged(bounds, "bounds")
    rank = row_number().over(Window.partitionBy("ticket").orderBy(desc("floor")))
    thresholds = (
        bounds.select("ticket", explode("sure").alias("floor"))
        .withColumn("place", rank)
        .filter(col("place") == k)
    )
    return (
        bounds.join(thresholds, "ticket")
        .withColumn(
            "rows", expr("filter(row, (number, place) -> ceiling[place] >= floor)")
        )
        .filter(size("rows") > 0)
        .select("ticket", "block", "floor", "page", "rows")
        .withColumn("whole", array_contains("rows", _WHOLE_PAGE))
    )


def _consolidate_full_page_reads(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Group full page reads into a few blocks to avoid replicating every page to every block."""
    (max_page_reads,) = (
        candidates.filter("whole").groupBy("page").count().agg(F.max("count")).first()
    )
    new_block = _hash_bucket(
        col("ticket"), math.ceil((max_page_reads or 1) / block_rows)
    )
    return candidates.withColumn(
        "block", when(col("whole"), new_block).otherwise(col("block"))
    )


def _fetch_candidate_rows(index: ApproximationFile, candidates: DataFrame) -> DataFrame:
    """Fetch the candidate rows from the index, once for each ``block`` that needs them."""
    full_pages = candidates.filter("whole").select("page", "block").distinct()
    partial_pages = candidates.join(full_pages, ["page", "block"], "left_anti")
    row_keys = partial_pages.select(explode("rows").alias("row"), "block")

    def fetch_by_key(join_key: str, keys_df: DataFrame) -> DataFrame:
        return prefilter_by_keys(index.rows, [join_key], keys_df.select(join_key)).join(
            keys_df, join_key
        )

    return fetch_by_key("page", full_pages).unionByName(
        fetch_by_key("row", row_keys.distinct())
    )


def scan_span(
    grid: QuantizationGrid, span: pa.Table, block: pa.Table, k: int
) -> pa.Table:
    """Run :func:`_scan_cells` on a span, keeping pages that may hold a query's top ``k`` rows."""
    span = span.sort_by("page")
    top_lower = np.full((len(block), k), -np.inf)
    page_results = []
    for start, end in pairwise([*find_run_starts(span["page"].to_numpy()), len(span)]):
        lower, row_ids, upper = _scan_cells(
            grid, span.slice(start, end - start), block, k
        )
        top_lower = np.sort(np.hstack([top_lower, lower]))[:, -k:]
        query_indices = np.flatnonzero(upper.max(axis=1) >= top_lower[:, 0])
        columns = {"page": pa.repeat(span["page"][start], len(query_indices))}
        columns |= {
            "sure": _to_list_array(lower[query_indices]),
            "row": _to_list_array(row_ids[query_indices]),
        }
        columns |= {
            "ceiling": _to_list_array(upper[query_indices]),
            "highest": upper[query_indices].max(axis=1),
        }
        page_results.append(pa.table({"query": query_indices, **columns}))
    if not page_results:
        return pa.table({})
    bounds = pa.concat_tables(page_results)
    bounds = bounds.filter(
        bounds["highest"].to_numpy() >= top_lower[bounds["query"].to_numpy(), 0]
    )
    query_keys = block.select(["ticket", "block"]).take(bounds["query"])
    bounds = bounds.drop_columns(["query", "highest"])
    return pa.table(
        query_keys.columns + bounds.columns,
        query_keys.column_names + bounds.column_names,
    )


def _scan_cells(
    grid: QuantizationGrid, page: pa.Table, block: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` lower bounds, and row ids and values of its top upper bounds.

    The smallest returned upper bound also applies to all remaining rows in the page.
    """
    lower, upper = grid.bounds(page, block)
    lower = np.pad(lower, [(0, 0), (k, 0)], constant_values=-np.inf)
    lower.partition(-k, axis=1)
    count = min(k + 1, len(page))
    top_indices = upper.argpartition(-count, axis=1)[:, -count:]
    row_ids = page["row"].to_numpy()[top_indices]
    row_ids[:, :1] = _WHOLE_PAGE
    return lower[:, -k:], row_ids, np.take_along_axis(upper, top_indices, axis=1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Negative overflow is clamped, as it may not reach the top k."""
    if (np.abs(vectors).astype(float) @ np.abs(query)).max() < _MOST_SCORE / 2:
        return vectors @ query
    exact_scores = vectors.astype(object) @ query.astype(object)
    if exact_scores.max() > _MOST_SCORE:
        raise OverflowError(f"a score {_OVERFLOW_MESSAGE}")
    return np.maximum(exact_scores, _LEAST_SCORE - 1).astype(np.int64)


def _score_in_bound_order(
    grid: QuantizationGrid, page: pa.Table, block: pa.Table, k: int
) -> pa.Table:
    """Score a page's vectors by descending upper bound, stopping once a query's top k is final."""
    ids = page["vec_id"].to_numpy()
    vectors = grid.matrix(page["vector"])
    results = []
    for query_row, query, upper in zip(
        block.select(["ticket", "query_id", "floor"]).to_pylist(),
        grid.matrix(block["query"]),
        grid.bounds(page, block)[1],
        strict=True,
    ):
        pending = np.flatnonzero((upper >= query_row["floor"]) & np.isfinite(upper))
        pending = pending[np.argsort(-upper[pending])]
        top_k, scores, batch_size = pending[:0], ids[:0], k
        while len(pending) and (len(top_k) < k or upper[pending[0]] >= scores[-1]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            top_k, scores = np.append(top_k, batch), np.append(
                scores, _scores(vectors[batch], query)
            )
            order = np.lexsort((ids[top_k], ~scores))[:k]
            top_k, scores = top_k[order], scores[order]
        results += [
            (query_row["ticket"], query_row["query_id"], *hit)
            for hit in zip(ids[top_k], scores)
        ]
    columns = np.array(results, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["ticket", "query_id", "vec_id", "score"])
