from __future__ import annotations

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    generate_random_text,
)
from trackweave.llm import language, queries

ALPHABETS = {"el": "αβγδεζηθ", "xa": "aabcdeef", "xb": "abccddfg"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (1, generate_random_text(rng, 60, letters), lang)
        for lang, letters in 20 * [*ALPHABETS.items()]
    ]
    ignored_rows = [(2, "zzz", None), (3, None, "none"), (None, "123", "digits")]
    return language.train(create_documents_df(spark, rows + ignored_rows))


def test_identifies_language_of_held_out_documents(spark, corpus_dir, corpus):
    is_correct = []
    for doc, row in zip(
        corpus, collect_sorted(queries.language_id(spark, corpus_dir)), strict=True
    ):
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert (row["lang_pred"] == "und") == (
            not regex.search(r"\p{L}", doc["text"] or "")
        )
        assert 0 <= row["score"] <= 1
        if row["held_out"] and doc["lang"]:
            is_correct.append(row["lang_pred"] == doc["lang"])
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_features_count_ngrams_per_text():
    texts = ["Abab, ab!", "", "12", "é", "  x 1 y", *filter(None, EDGE_CASE_TEXTS[:7])]
    _, counts, offsets = language.HashedNgramFeatures(longest=3, bits=18).count(
        pa.array(texts)
    )
    for text, start, end in zip(texts, offsets, offsets[1:]):
        words = regex.findall(r"\p{L}+", text.lower())
        normalized = " ".join(["", *words, ""]) if words else ""
        expected = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(counts[start:end]) == sorted(expected.values())


def plain_counts(text: str | None) -> Counter:
    """Compute the default feature counts for a text, hashing one n-gram at a time."""
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "").split()
    normalized = "\0".join(["", *words, ""]) if words else ""
    counts = Counter()
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 4]:
            ngram_hash = (
                (ngram_hash ^ (ngram_hash >> 15) ^ (ord(char) + 1)) * 0x9E3779B1 % 2**32
            )
            counts[ngram_hash >> 15] += 1
    return counts


def test_batch_ngram_counts_are_exact_with_bounded_memory():
    texts = [
        generate_random_text(random.Random(3), 900, "abc"),
        "a",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    batch = pa.array(100 * texts)
    language.HashedNgramFeatures().count(batch[:1])
    tracemalloc.start()
    buckets, counts, offsets = language.HashedNgramFeatures().count(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    actual = [
        list(zip(buckets[a:b], counts[a:b])) for a, b in zip(offsets, offsets[1:])
    ]
    assert actual == 100 * [sorted(plain_counts(text).items()) for text in texts]
    assert peak_bytes < 45 * batch.nbytes


def test_training_aggregates_edge_case_and_duplicate_rows_without_per_text_counts(
    spark, monkeypatch
):
    texts = {
        "xa": [*EDGE_CASE_TEXTS, "word", "a"],
        "xb": [generate_random_text(random.Random(4), 15_000), None, "b"],
    }
    rows = [(1, text, lang) for lang in texts for text in texts[lang]] + [
        (None, "zzz", None)
    ]
    monkeypatch.delattr(language.HashedNgramFeatures, "count")
    trained_model = language.train(create_documents_df(spark, rows).coalesce(1))
    assert np.exp(trained_model.log_priors) == pytest.approx([8 / 10, 2 / 10])
    for lang, actual in zip(texts, trained_model.log_probabilities, strict=True):
        sparse_counts = sum(map(plain_counts, texts[lang]), Counter())
        counts = np.zeros(2**17)
        counts[list(sparse_counts)] = list(sparse_counts.values())
        assert np.array_equal(
            actual, np.log(0.99 * counts / sum(counts) + 0.01 / 2**17, dtype="f4")
        )


def test_prediction_uses_full_text_and_ignores_labels(spark, model):
    rng = random.Random(2)
    mostly_greek_text = (
        generate_random_text(rng, 2000, ALPHABETS["xa"])
        + generate_random_text(rng, 1000, ALPHABETS["el"]) * 150
    )
    rows = [
        (0, mostly_greek_text, "xa"),
        (1, "CDG GCD DDC", "el"),
        (2, None, "el"),
        (3, "4 + 2"),
    ]
    predictions = collect_sorted(
        language.identify(create_documents_df(spark, rows), model)
    )
    assert model.languages == list(ALPHABETS)
    assert [row["lang_pred"] for row in predictions] == ["el", "xb", "und", "und"]
    assert [round(row["score"]) for row in predictions] == [1, 1, 0, 0]


def test_filter_drops_non_alphabetic_texts_and_unknown_or_excluded_languages(
    spark, model
):
    docs = create_documents_df(spark, ["αβγ δεζ", "abee faab eee", "42", None, "中文"])
    assert [
        row["doc_id"]
        for row in collect_sorted(language.filter_by_language(docs, model))
    ] == [0, 1]
    assert language.filter_by_language(docs, model, languages=["el"]).count() == 1


def test_ties_break_alphabetically_and_unlabelled_data_yields_empty_model(spark):
    tied_docs = create_documents_df(spark, [(0, "same", "b"), (1, "same", "a")])
    assert tuple(language.identify(tied_docs, language.train(tied_docs)).first())[
        1:
    ] == ("a", 0.5)
    with pytest.raises(ValueError, match="more than 1 values"):
        language.train(tied_docs, max_languages=1)
    unlabelled_docs = create_documents_df(spark, ["text", "42"])
    empty_model = language.train(unlabelled_docs)
    assert {
        row.lang_pred
        for row in language.identify(unlabelled_docs, empty_model).collect()
    } == {"und"}
    assert [
        row.text
        for row in language.filter_by_language(unlabelled_docs, empty_model).collect()
    ] == ["text"]
