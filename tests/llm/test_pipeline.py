"""Test the pipeline end to end on a synthetic corpus with toxic, duplicate and contaminated rows."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from axlewatch.llm.queries import get_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_df,
    to_sorted_tuples,
    generate_words,
    add_insults,
)


def write_corpus(spark, output_dir, rows, labels, items) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": make_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": make_df(spark, items, item_id=pa.int64(), text=pa.string()),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_drops_only_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    rng = random.Random(6)

    def generate_text(num_words: int = 60) -> str:
        return " ".join(generate_words(rng, num_words))

    benchmark_text = generate_text(25)
    shared_text = generate_text()
    clean = [(doc_id, generate_text()) for doc_id in range(100, 300)]
    toxic = [
        (doc_id, " ".join(add_insults(rng, generate_words(rng, 60))))
        for doc_id in range(2, 80)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in clean + toxic]

    # The first of two near-duplicates is toxic, so deduplication must keep the second.
    toxic += [(1, f"{shared_text} 1d10t m0r0n")]
    duplicates = [
        clean[0],
        (400, clean[1][1]),
        (401, clean[2][1] + " again"),
        (None, clean[3][1]),
    ]
    contaminated = [
        (500, f"{generate_text()} {benchmark_text.upper()} {generate_text()}")
    ]
    short_overlap = " ".join(benchmark_text.split()[:9])
    clean += [
        (600, shared_text),
        (601, f"{generate_text()} {short_overlap}"),
        (602, None),
        (603, ""),
    ]
    clean += [(604, generate_text(30_000)), (None, generate_text())]

    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated,
        labels,
        [(1, benchmark_text)],
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, clean_text in clean:
        token_ids = tokenizer.encode(clean_text or "", add_special_tokens=False).ids
        decoded_hash = sha256(
            tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        ).hexdigest()
        expected.append(
            (doc_id, len(token_ids), np.array(token_ids, "<u4").tobytes(), decoded_hash)
        )
    assert to_sorted_tuples(corpus_pipeline.run(spark, corpus_dir)) == to_sorted_tuples(
        expected
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
