"""Test the predefined queries on the sample tables against reference SQL or the tokenizers library."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from axlewatch.llm import queries
from axlewatch.queries.inputs import table
from tests.comparison import assert_same_rows, run_sql

SQL_QUERY_NAMES = [
    name for name in vars(queries) if hasattr(queries, f"{name.upper()}_SQL")
]


@pytest.fixture(scope="module")
def texts(spark, fleet_dir) -> dict[int, str]:
    return dict(
        sorted(table(spark, fleet_dir, "documents").select("doc_id", "text").collect())
    )


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, fleet_dir, name):
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), fleet_dir)
    assert_same_rows(getattr(queries, name)(spark, fleet_dir), expected)


def test_digests_and_stored_tokens_match_reference_tokenizer(spark, fleet_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected_digests = []
    expected_stored_tokens = []
    offset = 0
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        packed = np.array([*token_ids, 1], "<u4").tobytes()
        hashes = (sha256(data).hexdigest() for data in (packed[:-4], decoded))
        expected_digests.append((doc_id, len(token_ids), *hashes))
        expected_stored_tokens.append(
            (doc_id, offset, len(token_ids) + 1, zlib.crc32(packed))
        )
        offset += len(token_ids) + 1
    assert sorted(queries.token_digests(spark, fleet_dir).collect()) == expected_digests
    assert (
        sorted(queries.stored_tokens(spark, fleet_dir).collect())
        == expected_stored_tokens
    )


def test_shards_preserve_all_document_text(spark, fleet_dir, texts):
    shard_rows = queries.document_shards(spark, fleet_dir).collect()
    encoded_texts = ((doc_id, text.encode()) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows")
        for doc_id, data in encoded_texts
    ]
    assert sorted(row[:4] for row in shard_rows) == expected
    assert Counter(row.shard for row in shard_rows) == Counter(
        n % 24 for n in range(len(texts))
    )
