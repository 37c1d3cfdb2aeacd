"""Builders for small test corpora. All text, including insults, is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ker lo mi nu ra sen ti vo den al or".split()
INSULTS = ("idiot", "loser", "moron", "stupid")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a b bitmap_bits bitmap_word block cell component corrections count failures fingerprint group "
    "host ids length listed_hash listed_id node page part path phrase point position rank row rows "
    "rule salt score set_id term text_hash ticket toxic vector verdict weight words"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def add_insults(rng: random.Random, words: list[str]) -> list[str]:
    words = words + rng.sample(INSULTS, rng.randint(1, 2))
    return rng.sample(words, len(words))


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with the given column names and types, in at most three partitions."""
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {n: lit("extra") for n in CONFLICTING_COLUMN_NAMES if n not in rows.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic order based only on their values."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def uses_python_udf(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
