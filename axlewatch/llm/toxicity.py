"""Score text toxicity after reversing the obfuscation used to evade keyword filters."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64
from pyspark.sql.types import StructType

from axlewatch.llm.batches import slice_batches
from axlewatch.llm.char_model import CharModel, fit_char_model
from axlewatch.llm.cue_fitting import fit_noisy_or
from axlewatch.llm.cues import NoisyOr
from axlewatch.llm.joins import filter_by_document_keys
from axlewatch.llm.restoration import (
    find_corrections,
    apply_corrections,
    with_corrections,
)
from axlewatch.llm.text import text_hash, text_or_empty
from axlewatch.sources.scratch import scratch_scope, staged

TOXICITY_THRESHOLD = 0.5


class ToxicityModel(NamedTuple):
    """A fitted model. Stores the ``corrections`` for its ``corpus`` to avoid decoding it twice."""

    language: CharModel
    classifier: NoisyOr
    corpus: DataFrame
    corrections: DataFrame


def is_held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values held out for evaluation."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return bucket.eqNullSafe(0)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> ToxicityModel:
    """Fit the character model on all texts and the classifier on deobfuscated, labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` columns. The classifier trains on at most
    ``max_examples`` labelled ids, sampled by hash, using every text and cue in that sample. Label
    rows containing a null are ignored. An id with multiple labels is toxic if any label is, and an
    id with multiple texts uses the lexicographic maximum. Without toxic examples, all scores are
    near zero.
    """
    char_model = fit_char_model(documents)
    corrections = find_corrections(documents, char_model)

    def restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.select(["example", "toxic"]).append_column(
                "text", apply_corrections(batch)
            )

    examples = with_corrections(
        _sample_examples(documents, labels, max_examples), corrections
    )
    examples = examples.mapInArrow(
        restore_batches, "example long, toxic boolean, text string"
    )
    with scratch_scope():
        classifier = fit_noisy_or(staged(examples, "examples"))
    return ToxicityModel(char_model, classifier, documents, corrections)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, with_text: bool = True
) -> DataFrame:
    """Return each row's ``doc_id``, optional ``restored`` text, and ``score`` from 0 to 1.

    The score depends only on the full, untruncated text, so duplicate texts get the same score.
    Null or empty text scores below 0.5, like any text without cues. Null and duplicate ids pass
    through, other columns are ignored, and empty input returns no rows. Texts are shuffled only if
    the corrections table is too large to broadcast.
    """
    return _scored(documents, model, with_text).drop("text_hash")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` is below ``threshold``, preserving all columns."""
    toxic_docs = _scored(documents, model, with_text=False).filter(
        col("score") >= threshold
    )
    return filter_by_document_keys(documents, staged(toxic_docs, "toxic"), "left_anti")


def _scored(documents: DataFrame, model: ToxicityModel, with_text: bool) -> DataFrame:
    is_training_corpus = documents is model.corpus
    classifier = model.classifier
    corrections = (
        model.corrections
        if is_training_corpus
        else find_corrections(documents, model.language)
    )
    input_df = documents.select(
        "doc_id", text_hash().alias("text_hash"), text_or_empty()
    )
    added_fields = StructType.fromDDL("restored string, " * with_text + "score double")
    schema = StructType([*input_df.schema[:2], *added_fields])
    output_columns = schema.fieldNames()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            restored = apply_corrections(batch)
            scored = batch.append_column("score", pa.array(classifier.score(restored)))
            yield scored.append_column("restored", restored).select(output_columns)

    return with_corrections(input_df, corrections).mapInArrow(score_batches, schema)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("example", xxhash64("doc_id"))
    )
