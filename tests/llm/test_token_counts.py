from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    generate_fuzz_texts,
)
from trackweave.llm import queries
from trackweave.llm.pieces import tokenizer_file
from trackweave.llm.token_counts import (
    MergeTable,
    count_tokens,
    max_prefix_length,
    prefix_counts,
)

TEXT_FRAGMENTS = [
    *" \n\t\xa0'é😀1.-<",
    "  ",
    "re",
    "ll",
    "s",
    "aaa",
    " inter",
    "national",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def table():
    return MergeTable.read(tokenizer_file(queries.COUNTING_MERGES))


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.COUNTING_MERGES)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_prefix_counts_match_encoding_each_prefix_separately(spark, table, count):
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(TEXT_FRAGMENTS, 600, 14)]
    prefix_df = prefix_counts(create_documents_df(spark, texts).coalesce(2), table)
    prefix_rows = collect_sorted(
        prefix_df.withColumn("fit", max_prefix_length("prefix_tokens", 6))
    )
    count_rows = collect_sorted(
        count_tokens(create_documents_df(spark, texts).coalesce(1), table, budget=6)
    )
    for text, prefix_row, count_row in zip(texts, prefix_rows, count_rows, strict=True):
        expected = [count((text or "")[:n]) for n in range(len(text or "") + 1)]
        assert prefix_row["prefix_tokens"] == expected, text
        assert (
            prefix_row["fit"]
            == count_row["fit_chars"]
            == max(n for n, k in enumerate(expected) if k <= 6)
        )
        assert (count_row["n_tokens"], count_row["over_limit"]) == (
            expected[-1],
            expected[-1] > 6,
        )


def test_token_counts_query_matches_tokenizers_library(
    spark, corpus_dir, corpus, count
):
    for doc, row in zip(
        corpus, collect_sorted(queries.token_counts(spark, corpus_dir)), strict=True
    ):
        text = doc["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), count(text))
        assert (
            row["over_limit"]
            == (row["n_tokens"] > 512)
            == (row["fit_chars"] < len(text))
        )


def test_counts_long_words_and_texts_without_truncation(spark, table, count):
    texts = ["a" * 100_000, "-" * 10_001, " " * 20_000 + "x", "so many words " * 90_000]
    rows = collect_sorted(
        count_tokens(create_documents_df(spark, texts), table, budget=0)
    )
    assert [(row["n_tokens"], row["fit_chars"]) for row in rows] == [
        (count(t), 0) for t in texts
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        MergeTable.read(tokenizer_file("word_bpe_49k.json"))
