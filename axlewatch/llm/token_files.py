"""Store a corpus as a single token id stream, ordered by ``doc_id``, in entropy-coded blocks.

A token store is a directory of three Parquet tables, so Spark's output committer makes writes
resilient to executor loss on any file system:

``frequencies``  ``id`` and ``frequency``: the frequency table shared by all blocks.
``blocks``       ``part``, the block's ``offset`` within that partition, ``doc_ids`` with their
                 ``lengths``, and the coder's ``payload`` and ``checkpoints``.
``parts``        the ``start`` offset of each ``part`` in the stream. It is written last, so its
                 presence marks the store as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from tokenizers import Tokenizer

from axlewatch.llm.batches import (
    as_list,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    slice_batches,
)
from axlewatch.llm.rans import Checkpoint, RansCoder, build_frequency_table
from axlewatch.llm.tokenization import (
    LibraryEncoder,
    TextCodec,
    apply_codec,
    read_tokenizer_definition,
)
from axlewatch.sources.files import escape_glob_path
from axlewatch.sources.scratch import scratch_scope, staged

_BLOCK_SCHEMA = (
    "part int, offset long, doc_ids array<long>, lengths array<long>, payload binary, "
    "checkpoints array<struct<states: binary, word: long, crc32: long>>"
)
_CHECKPOINT_TYPE = pa.struct(
    {"states": pa.binary(), "word": pa.int64(), "crc32": pa.int64()}
)
# Blocks are large and already compressed, so a few fill a row group that one task can read.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to the new directory ``path``.

    Null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` sort first. Rows
    with a duplicate ``doc_id`` are all kept, ordered by a hash of their tokens. Documents are never
    split across blocks, so one longer than ``block_tokens`` gets its own block, with more
    checkpoints. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    vocab_size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
    end_token = lit(np.array(end_id, id_type).tobytes())

    with scratch_scope():
        codec = TextCodec(definition, LibraryEncoder, id_type, memo_bytes=112 << 20)
        encoded = apply_codec(documents, codec, decode=False).select(
            col("doc_id").cast("long"),
            xxhash64("ids").alias("content"),
            monotonically_increasing_id().alias("row"),
            concat("ids", end_token).alias("ids"),
        )
        encoded = staged(encoded, "token-ids")
        frequencies = build_frequency_table(_count_ids(encoded, vocab_size, id_type))
        frequency_table = pa.table(
            {"id": np.arange(vocab_size), "frequency": frequencies}
        )
        spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
            f"{path}/frequencies"
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _encode_partition(
                batches, RansCoder(frequencies), id_type, block_tokens
            )

        # The row id lets even duplicates of one document be spread across partitions.
        sort_keys = ["doc_id", "content", "row"]
        sorted_docs = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = sorted_docs.select("doc_id", "ids").mapInArrow(
            encode_batches, _BLOCK_SCHEMA
        )
        blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(f"{path}/blocks")

    token_count = F.sum(
        expr("aggregate(lengths, 0L, (total, length) -> total + length)")
    )
    part_sizes = dict(
        sorted(_table(spark, path, "blocks").groupBy("part").agg(token_count).collect())
    )
    parts = {
        "part": pa.array(list(part_sizes), pa.int32()),
        "start": lengths_to_offsets(part_sizes.values())[:-1],
    }
    spark.createDataFrame(pa.table(parts)).coalesce(1).write.parquet(f"{path}/parts")


def read_token_store(
    spark: SparkSession, path: str, start_offset: int = 0, end_offset: int = 2**63 - 1
) -> DataFrame:
    """Read ``doc_id``, the ``start`` offset in the stream, and little-endian 32-bit ``ids``.

    Returns the documents that start in ``[start_offset, end_offset)``, or all of them by default.
    Decoding begins at the nearest checkpoint and fails on a checksum mismatch.
    """
    frequency_table = _table(spark, path, "frequencies").toArrow().sort_by("id")
    frequencies = frequency_table["frequency"].to_numpy()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for batch in slice_batches(batches, "payload"):
            for block in batch.to_pylist():
                yield _decode_block(block, coder, start_offset, end_offset)

    # Small enough to broadcast: there is one row per task that wrote the store.
    parts = broadcast(_table(spark, path, "parts"))
    block_end = expr("aggregate(lengths, start, (total, length) -> total + length)")
    return (
        _table(spark, path, "blocks")
        .join(parts, "part")
        .withColumn("start", col("start") + col("offset"))
        .filter((col("start") < end_offset) & (block_end > start_offset))
        .mapInArrow(decode_batches, "doc_id long, start long, ids binary")
    )


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{path}/{name}"))


def _count_ids(encoded: DataFrame, vocab_size: int, id_type: str) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        encoded.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
    )
    ids, sums = totals.toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[ids.to_numpy()] = sums.to_numpy()
    return counts


def _encode_partition(
    batches: Iterator[pa.RecordBatch], coder: RansCoder, id_type: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    bytes_per_id = np.dtype(id_type).itemsize
    offset = 0
    for doc_ids, packed_docs in _batch_documents(batches, block_tokens * bytes_per_id):
        ids = np.frombuffer(b"".join(packed_docs), id_type)
        payload, checkpoints = coder.encode(ids)
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [
                    [len(packed_ids) // bytes_per_id for packed_ids in packed_docs]
                ],
                "payload": [payload],
                "checkpoints": pa.array([checkpoints], pa.list_(_CHECKPOINT_TYPE)),
            }
        )
        offset += len(ids)


def _batch_documents(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[list, list[bytes]]]:
    """Yield doc ids and packed tokens for runs of consecutive documents that fit ``max_bytes``."""
    doc_ids, packed_docs, buffered_bytes = [], [], 0
    for batch in slice_batches(batches, "ids"):
        for doc_id, packed_ids in zip(
            batch["doc_id"].to_pylist(), as_list(batch["ids"]), strict=True
        ):
            if packed_docs and buffered_bytes + len(packed_ids) > max_bytes:
                yield doc_ids, packed_docs
                doc_ids, packed_docs, buffered_bytes = [], [], 0
            doc_ids.append(doc_id)
            packed_docs.append(packed_ids)
            buffered_bytes += len(packed_ids)
    if packed_docs:
        yield doc_ids, packed_docs


def _decode_block(
    block: dict, coder: RansCoder, start_offset: int, end_offset: int
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(block["lengths"])
    doc_starts = block["start"] + offsets[:-1]
    low, high = doc_starts.searchsorted([start_offset, end_offset])
    checkpoints = [Checkpoint(**checkpoint) for checkpoint in block["checkpoints"]]
    ids = coder.decode(
        block["payload"], checkpoints, offsets[-1], offsets[low], offsets[high]
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"][low:high], pa.int64()),
            "start": doc_starts[low:high],
            "ids": unflatten_bytes(
                ids, offsets[low : high + 1] - offsets[low], pa.binary()
            ),
        }
    )
