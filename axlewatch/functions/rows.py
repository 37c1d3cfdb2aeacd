"""Helpers for building rows and conditions from lists of columns."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)


def stack_rows(rows: Iterable[Mapping[str, Column | str | float]]) -> Column:
    """A generator that emits one row per mapping; values other than columns are literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def unpivot_structs(rows: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Turn every struct column beside ``keys`` into a row of its fields, named under ``label``."""
    # Unpivot gives all structs the first one's type, in which a field may not allow for null.
    nullable = [col(name).cast(kind) for name, kind in rows.dtypes if name not in keys]
    stacked = rows.select(*keys, *nullable).unpivot(list(keys), None, label, "fields")
    return stacked.select(*keys, label, "fields.*")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """The rows of all ``tables``, matched by column name; null where a table lacks a column."""
    return reduce(
        lambda rows, more: rows.unionByName(more, allowMissingColumns=True), tables
    )


def aggregate_for_skewed_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """``aggregates`` per ``keys``, for joining back to rows among which one key may be very common.

    The keys are returned as aggregates too. A join on them then shuffles both sides, and only such
    a join can split the rows of a hot key among several tasks.
    """
    groups = [col(key).alias(f"{key} group") for key in keys]
    totals = rows.groupBy(*groups).agg(
        *(F.max(key).alias(key) for key in keys), *aggregates
    )
    return totals.select(totals.columns[len(keys) :])


def any_of(conditions: Iterable[Column]) -> Column:
    """The disjunction of ``conditions``; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def null_as_false(condition: Column) -> Column:
    """``condition`` with null read as false."""
    return coalesce(condition, lit(False))


def quote_identifier(name: str) -> str:
    """A column name from a log header, safe to use whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """``text`` as SQL, spelled in hexadecimal so that no character or session setting matters."""
    return f"STRING(X'{text.encode().hex()}')"


def fingerprint(names: Iterable[str]) -> Column:
    """An aggregate that tells different collections of rows apart, whatever their order."""
    digest = F.sum(xxhash64(*map(quote_identifier, names)).cast("decimal(38, 0)"))
    return concat_ws("/", count("*"), digest)
