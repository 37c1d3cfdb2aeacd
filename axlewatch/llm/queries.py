"""Predefined queries that apply each operator to a full table in a corpus directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Large outputs are reduced to counts and digests that can be compared between
runs. Each ``<QUERY>_SQL`` constant is a brute-force reference implementation in DuckDB SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from axlewatch.llm.collocations import mine_collocations
from axlewatch.llm.decontamination import find_contamination
from axlewatch.llm.embedding_duplicates import cluster_embeddings
from axlewatch.llm.filter_audit import audit_filters
from axlewatch.llm.joins import create_literal_table
from axlewatch.llm.licenses import scan_licenses
from axlewatch.llm.main_text import extract_main_text
from axlewatch.llm.near_duplicates import SimilaritySettings, cluster_near_duplicates
from axlewatch.llm.sharding import shuffle_into_shards
from axlewatch.llm.token_files import read_token_store, write_token_store
from axlewatch.llm.tokenization import round_trip
from axlewatch.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity,
    is_held_out,
    score_toxicity,
)
from axlewatch.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from axlewatch.llm.vector_search import (
    build_approximation_file,
    quantize_vectors,
    top_inner_products,
)
from axlewatch.queries.inputs import table
from axlewatch.sources.scratch import scratch_folder

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

_LOWER_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the end-of-word BPE tokenizer in ``directory`` or else ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out split."""
    return table(spark, data_dir, "labels").filter(~is_held_out())


def _n_tokens() -> Column:
    return expr("length(ids) DIV 4").alias("n_tokens")


def _listed(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    documents = table(spark, data_dir, "documents")
    model = fit_toxicity(documents, load_training_labels(spark, data_dir))
    return score_toxicity(documents, model, with_text=False).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses by mention (``base_labels``) and by mention or notice (``labels``).

    ``score`` is the highest product of a notice's containment and wording, or 0 with no notices.
    """
    scores = transform(
        "notices", lambda notice: notice["containment"] * notice["wording"]
    )
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _listed(col("mentions.label")).alias("base_labels"),
        _listed(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max(scores), lit(0.0)).alias("score"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% similarity of three-word shingles and flag the representatives."""
    settings = SimilaritySettings(shingle_words=3, threshold=0.85)
    clusters = cluster_near_duplicates(table(spark, data_dir, "documents"), settings)
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return clusters.withColumn("kept", is_representative)


DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, by ``URL_RULES`` or as aliases of a blocked URL."""
    rules = create_literal_table(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(table(spark, data_dir, "pages"), rules).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip(table(spark, data_dir, "documents"), get_tokenizer_path()).select(
        "doc_id",
        _n_tokens(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbours of each embedding whose id is a multiple of 50."""
    vectors = quantize_vectors(table(spark, data_dir, "embeddings"), scale=256)
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return top_inner_products(build_approximation_file(vectors), queries, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shuffled shards whose row counts differ by at most one.

    ``size`` is the text's length in bytes plus 8 for the id. Null text counts as zero bytes.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, shards=24).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items.

    ``n_near_items`` also counts items with an n-gram whose words all match within one position,
    such as when a word was inserted or two were swapped.
    """
    documents, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    covered_words_sql = (
        "aggregate(exact_spans, 0L, (n, span) -> n + span.last - span.first + 1)"
    )
    return find_contamination(documents, benchmark, width=10, slack=1).select(
        "doc_id",
        "n_words",
        expr(covered_words_sql).alias("n_hit"),
        size("exact_item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("exact_item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (size("exact_spans") > 0).alias("contaminated"),
        size("item_ids").cast("long").alias("n_near_items"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM passages JOIN windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
), postings AS (
    SELECT doc_id, unnest(words) AS term, generate_subscripts(words, 1) AS place FROM texts
), rarest AS (
    SELECT item_id, phrase, unnest(min(struct_pack(uses, term, lead)))
    FROM (SELECT *, unnest(phrase) AS term, generate_subscripts(phrase, 1) AS lead FROM windows)
    JOIN (SELECT term, count(*) AS uses FROM postings GROUP BY term) USING (term)
    GROUP BY item_id, phrase
), probes AS (
    SELECT doc_id, item_id, phrase, place AS anchor, unnest(phrase) AS wanted,
           place - lead + generate_subscripts(phrase, 1) AS proper
    FROM rarest JOIN postings USING (term)
), near AS (
    SELECT doc_id AS near_id, item_id
    FROM probes q SEMI JOIN postings p
    ON p.doc_id = q.doc_id AND term = wanted AND place BETWEEN proper - 1 AND proper + 1
    GROUP BY doc_id, item_id, phrase, anchor HAVING count(*) = len(phrase)
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated,
       (SELECT count(DISTINCT item_id) FROM near WHERE near_id = doc_id) AS n_near_items
FROM texts LEFT JOIN hits USING (doc_id)
"""


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    path = f"{scratch_folder(spark, 'token-store')}/store"
    write_token_store(
        table(spark, data_dir, "documents"), path, get_tokenizer_path(), end_id=1
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words seen at least 30 times."""
    return mine_collocations(table(spark, data_dir, "documents"))


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+'
    ) AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM pieces)
), counts AS (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30),
inside AS (
    SELECT lang, f AS longer,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
    FROM (SELECT *, unnest(range(2, len(words))) AS width FROM counts)
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM counts c
    ANTI JOIN inside i ON c.lang = i.lang AND c.words = i.words AND 100 * longer >= 80 * f
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, x.f AS l, y.f AS r,
           (2000000 * a::HUGEINT // (x.f + y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each of five filters removes per source, at each step of every permutation."""
    return audit_filters(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || unnest([x FOR x IN ['A', 'B', 'C', 'D', 'E'] IF x NOT IN filter_order])
    FROM orders
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * list_unique(words) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), steps AS (
    SELECT *, filter_order[step] AS letter, letter IN failed AS fails,
           translate(failed, filter_order[:step - 1], '') <> failed AS gone
    FROM (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM (
            SELECT *, unnest((SELECT list(filter_order) FROM orders WHERE len(filter_order) = 5))
                AS filter_order
            FROM judged
        )
    )
)
SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed,
       count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps GROUP BY part, filter_order, step, letter
"""


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity 0.95, count their edges and flag representatives."""
    clusters = cluster_embeddings(table(spark, data_dir, "embeddings"))
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y
    ON x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.95
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reach JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""
