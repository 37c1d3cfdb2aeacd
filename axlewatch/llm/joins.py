"""Join helpers that avoid shuffling the corpus and keep broadcast sizes bounded."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    from_json,
    inline,
    lit,
    octet_length,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from axlewatch.llm.text import text_hash

_BROADCAST_BYTES = 32 * 1024 * 1024
_BITMAP_WORDS = 1 << 20


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a config table as a literal in the query plan, so it needs no Python worker."""
    field_names = StructType.fromDDL(schema).fieldNames()
    records_json = json.dumps(
        [dict(zip(field_names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), f"array<struct<{schema}>>"))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small; larger ones are shuffled."""
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(df) if (size_bytes or 0) <= _BROADCAST_BYTES else df


def prefilter_by_keys(
    df: DataFrame, keys: Sequence[Column | str], keys_df: DataFrame
) -> DataFrame:
    """Return rows whose ``keys`` match a row of ``keys_df``, possibly with false positives.

    Use this to shrink a large table before an exact join shuffles it. The lookup keys are hashed
    into a fixed-size bitmap, so the broadcast is bounded regardless of the number of keys.
    """

    def get_bitmap_position(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = xxhash64(*columns)
        mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return shiftright(key_hash, 6).bitwiseAND(_BITMAP_WORDS - 1), mask

    word_index, mask = get_bitmap_position(keys_df.columns)
    bitmap = keys_df.groupBy(word_index.alias("bitmap_word")).agg(
        bit_or(mask).alias("bitmap_bits")
    )
    word_index, mask = get_bitmap_position(keys)
    is_set = (word_index == bitmap["bitmap_word"]) & (
        mask.bitwiseAND(bitmap["bitmap_bits"]) != 0
    )
    return df.join(broadcast(bitmap), is_set, "left_semi")


def filter_by_document_keys(
    documents: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join documents with materialized ``doc_id`` and ``text_hash`` keys."""
    keys = broadcast_if_small(
        keys_df.selectExpr("doc_id AS listed_id", "text_hash AS listed_hash")
    )
    join_condition = col("doc_id").eqNullSafe(keys["listed_id"]) & (
        text_hash() == keys["listed_hash"]
    )
    return documents.join(keys, join_condition, how)
