"""Remove toxic, near-duplicate and benchmark-contaminated documents, then tokenize the rest.

Each stage takes the Spark session, the previous stage's output and the directory containing
``documents``, ``labels`` and ``benchmark``. All but the last preserve the input schema, including
extra columns of any name. Every stage processes full texts, evaluates rows with a null or duplicate
ID on their own text, and accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from axlewatch.llm.decontamination import drop_contaminated
from axlewatch.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from axlewatch.llm.queries import get_tokenizer_path, load_training_labels
from axlewatch.llm.tokenization import round_trip
from axlewatch.llm.toxicity import drop_toxic, fit_toxicity
from axlewatch.queries.inputs import table
from axlewatch.sources.files import escape_glob_path
from axlewatch.sources.scratch import scratch_folder, scratch_scope, scratch_writer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose restored text is more likely toxic than not. Keep empty documents."""
    return drop_toxic(docs, fit_toxicity(docs, load_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group. Keep all empty documents."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Keep empty documents."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"), width=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's 32-bit token ``ids`` and decoded-text hash. Null text has no tokens."""
    return round_trip(docs, get_tokenizer_path()).select(
        "doc_id",
        expr("length(ids) DIV 4").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_contamination),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            scratch_writer(stage(spark, docs, sf_dir)).parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(escape_glob_path(f"{scratch_dir}/{name}"))
    return docs
