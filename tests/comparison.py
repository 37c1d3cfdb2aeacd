"""Compare Spark results with DuckDB query results and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(
    statement: str, data_dir: str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and any named Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance."""
    left = _to_sorted_table(actual)
    right = _to_sorted_table(expected)
    assert left.column_names == right.column_names
    assert left.schema.types == right.schema.types
    assert len(left) == len(right)
    for name in left.column_names:
        if pa.types.is_float64(left[name].type):
            assert left[name].is_null() == right[name].is_null(), name
            np.testing.assert_allclose(
                left[name], right[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            pairs = zip(left[name].to_pylist(), right[name].to_pylist(), strict=True)
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} differ, such as {mismatches[:3]}"


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).combine_chunks()
