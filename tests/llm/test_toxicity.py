"""Tests for deobfuscation and toxicity scoring on held-out texts. The insults are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from axlewatch.llm.char_model import END, START, NgramCosts, fit_char_model
from axlewatch.llm.deobfuscation import WordDecoder
from axlewatch.llm.queries import toxicity_scores
from axlewatch.llm.restoration import (
    find_corrections,
    apply_corrections,
    with_corrections,
)
from axlewatch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from axlewatch.queries.inputs import table
from tests.llm.corpus import (
    documents,
    make_df,
    to_sorted_tuples,
    generate_words,
    add_insults,
)

OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "M0R0N!": "moron!",
    "$tup1d": "stupid",
    "l.o.s.e.r": "loser",
    "s t u p i d,": "stupid,",
    "m o r o n l o s e r": "moron loser",
    "stuuuupiiid": "stupid",
    "id*ot": "idiot",
    "1 0 5 3 r": "loser",
    "mo​ron": "moron",
    "goooood": "good",
    "id iot": "idiot",
    "i d iot": "idiot",
    "(mor on)": "(moron)",
    "5t up 1d.": "stupid.",
}


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def restored(spark, texts: list[str], char_model) -> list[str]:
    docs_df = documents(spark, enumerate(texts)).select("doc_id", "text")
    arrow_table = with_corrections(
        docs_df, find_corrections(docs_df, char_model)
    ).toArrow()
    return apply_corrections(
        arrow_table.sort_by("doc_id").combine_chunks().to_batches()[0]
    ).to_pylist()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = []
    labels = [(None, 1), (1, None), (0, 0), (10**6, 1)]
    for doc_id in range(600):
        words = [*generate_words(rng, rng.randint(5, 80)), "good"]
        rows.append(
            (doc_id, " ".join(words if doc_id % 4 else add_insults(rng, words)))
        )
        labels.append((doc_id, int(doc_id % 4 == 0)))
    rows += [rows[0], (None, "no id"), (2, None), (3, "")]
    return fit_toxicity(documents(spark, rows), make_labels_df(spark, labels))


def test_deobfuscates_text_before_scoring(spark, model):
    rows = [
        (doc_id, f"Baker  {word}\nmilo")
        for doc_id, word in enumerate(OBFUSCATION_CASES)
    ]
    scored = score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    assert [row.restored for row in scored] == [
        f"baker {w} milo" for w in OBFUSCATION_CASES.values()
    ]
    assert [row.score >= 0.5 for row in scored] == [
        word != "good" for word in OBFUSCATION_CASES.values()
    ]


def test_unobfuscated_text_is_unchanged(spark, model):
    texts = [
        "good",
        "in 2024 (baker) costs $15.",
        "baker-milo",
        "1 2 3",
        "a",
        "b",
        "c",
        "",
    ]
    texts += ["id, iot", "mor", "on", "baker milo"]
    assert restored(spark, texts, model.language) == texts


def test_viterbi_finds_min_cost_path_using_only_requested_ngrams():
    rng = random.Random(3)
    decoder = WordDecoder(order=4)

    def count_ngrams(strings) -> Counter:
        pairs = product(strings, range(5))
        return Counter(s[i : i + n] for s, n in pairs for i in range(len(s) - n + 1))

    counts = count_ngrams(START + word + END for word in generate_words(rng, 2_000))
    costs = NgramCosts(counts)

    def compute_cost(path) -> float:
        words = (
            START + w + END
            for w in "".join(chars for _, chars, _ in path).split(END)
            if w
        )
        model_cost = sum(
            costs[w[max(0, end - 4) : end]]
            for w in words
            for end in range(2, len(w) + 1)
        )
        return model_cost + sum(channel_cost for _, _, channel_cost in path)

    for _ in range(500):
        word = (
            "".join(rng.choices("ballooee104*.( !", k=6)) + "n" + rng.choice(["", "!"])
        )
        requested_counts = {
            ngram: counts[ngram] for ngram in count_ngrams(decoder.stretches(word))
        }
        decoded = decoder.cheapest(word, NgramCosts(requested_counts))
        paths = [
            ("".join(arc[0] for arc in p), compute_cost(p))
            for p in product(*decoder.lattice(word))
        ]
        decoded_cost = min(total for output, total in paths if output == decoded)
        assert math.isclose(decoded_cost, min(total for _, total in paths))


def test_handles_symbol_only_words_and_leading_or_trailing_symbols(spark, monkeypatch):
    monkeypatch.setattr("axlewatch.llm.restoration._LOT_BYTES", 30)
    monkeypatch.setattr("axlewatch.llm.joins._BROADCAST_BYTES", 0)
    # The insults, their obfuscated forms and the numbers are synthetic test data.
    text = " ".join(
        [
            *generate_words(random.Random(2), 5_000),
            *["ass", "clown", "yeti", "a", "is"] * 50,
        ]
    )
    char_model = fit_char_model(documents(spark, [(1, text)]))
    corrections = {
        "@$$": "ass",
        "(4$$!)": "(ass!)",
        "@ $ $": "ass",
        "(lown": "clown",
        "((l0wn)": "(clown)",
        "yet!": "yeti",
        "yet!!": "yeti!",
    }
    unchanged = "(clown) clown! (a) 4 15! 1.5 $4.55 (15) 2024-04-05 @ *** :-( (!) +--+ <=> ''".split()
    unchanged += ["1 + 5", "* * *"]
    assert restored(spark, [*corrections, *unchanged], char_model) == [
        *corrections.values(),
        *unchanged,
    ]


def test_scores_full_text_and_edge_case_rows(spark, model):
    long_text = " ".join(generate_words(random.Random(5), 60_000))
    clean_rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (None, "baker"),
        (4, "milo"),
        (4, "milo"),
        (5, "?!"),
    ]
    clean_rows.append((7, "ba1" * 20_000))
    docs_df = documents(
        spark, [*clean_rows, (6, f"{long_text} m0r0n"), (4, "idiot"), (None, "loser")]
    )
    scores = [
        row.score for row in score_toxicity(docs_df, model).select("score").collect()
    ]
    assert len(scores) == len(clean_rows) + 3 and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == to_sorted_tuples(
        clean_rows
    )


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    rng = random.Random(7)
    benign_words = generate_words(rng, 200)
    texts = [add_insults(rng, generate_words(rng, 30)) for _ in range(60)]
    texts += [[*benign_words, "idiot", *generate_words(rng, 1)] for _ in range(1_500)]
    labels = [(doc_id, int(doc_id < len(texts))) for doc_id in range(len(texts) + 300)]
    texts += [generate_words(rng, 30) for _ in range(300)]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    model = fit_toxicity(docs_df, make_labels_df(spark, labels))
    benign_score, toxic_score = model.classifier.score(
        pa.array([" ".join(benign_words), "idiot"])
    )
    assert benign_score < 0.5 < toxic_score


def test_shared_footer_does_not_mask_training_examples(spark):
    rng = random.Random(8)
    footer = generate_words(rng, 200)
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(400)]
    texts = [generate_words(rng, 9) for _ in labels]
    texts[:100] = (add_insults(rng, words) for words in texts[:100])
    docs_df = documents(spark, enumerate(" ".join(words + footer) for words in texts))
    filtered_df = drop_toxic(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(100, 400))


def test_keeps_empty_texts_when_all_training_examples_are_toxic(spark):
    docs_df = documents(
        spark, [(doc_id, "" if doc_id else None) for doc_id in range(9)]
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(doc_id, 1) for doc_id in range(9)])
    )
    assert drop_toxic(docs_df, model).count() == 9


def test_model_without_training_data_flags_nothing(spark):
    empty_model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
    assert drop_toxic(documents(spark, [(1, "1d10t")]), empty_model).count() == 1


def test_accuracy_on_held_out_labels(spark, fleet_dir):
    scored_df = toxicity_scores(spark, fleet_dir).join(
        table(spark, fleet_dir, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.predicted == row.toxic for row in held_out) >= 0.95 * len(held_out)
