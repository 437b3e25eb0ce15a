from __future__ import annotations

import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SPLIT_PATTERN,
    create_documents_df,
    collect_sorted,
    generate_fuzz_texts,
    generate_random_text,
    sha256,
)
from trackweave.llm import byte_bpe, queries
from trackweave.llm.pieces import PretokenizedTexts


@pytest.fixture(scope="module")
def ranks():
    return queries.encoding_ranks()


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip(spark, texts, ranks, **options):
    encoded = byte_bpe.encode(
        create_documents_df(spark, texts).coalesce(1), ranks, **options
    )
    rows = collect_sorted(encoded.withColumn("decoded", byte_bpe.decode("ids", ranks)))
    assert [row["ids"] for row in rows] == list(
        map(make_reference_encoder(ranks), texts)
    )
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("'sterlvmd A1é٣!\n\xa0\x1c😀") | st.text(), min_size=1, max_size=5)
)
def test_pretokenization_matches_split_pattern(texts):
    pretokenized = PretokenizedTexts(pa.array(texts))
    words = [word.decode() for word in pretokenized.words().to_pylist()]
    actual = [
        words[start:end]
        for start, end in zip(pretokenized.first_words, pretokenized.first_words[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_query_matches_tiktoken(spark, corpus_dir, corpus, ranks):
    encode = make_reference_encoder(ranks)
    assert collect_sorted(queries.byte_bpe_round_trip(spark, corpus_dir)) == [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids := encode(doc["text"])),
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(doc["text"]),
        }
        for doc in corpus
    ]


def test_long_words_and_texts_round_trip_with_cache_eviction(spark, ranks, as_if_large):
    rng = random.Random(1)
    limit = byte_bpe.MAX_FOLD_LENGTH
    words = [
        generate_random_text(rng, n).replace(" ", "")[:n]
        for n in (limit - 1, limit, limit + 1, 9000)
    ]
    long_texts = [
        "a" * 30_000,
        " " * 5000 + "x",
        "=" * limit,
        "中" * 2000,
        generate_random_text(rng, 50) * 5000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *words,
        *long_texts,
        *(generate_random_text(rng, 8, "abc") for _ in range(400)),
    ]
    assert_round_trip(spark, texts, ranks, known_words=500)


def test_round_trip_with_arbitrary_merge_ranks(spark):
    tokens = sorted(
        {
            text.encode()
            for text in generate_fuzz_texts(list("ab"), 40, 6)
            if len(text) > 1
        }
    )
    random.Random(2).shuffle(tokens)
    ranks = {
        token: i for i, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    assert_round_trip(
        spark,
        [
            *generate_fuzz_texts(list("aab"), 300, 14),
            *generate_fuzz_texts(list("ab"), 6, 3000),
        ],
        ranks,
    )


def test_encode_avoids_shuffle_and_decode_rejects_unknown_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    plan = (
        byte_bpe.encode(create_documents_df(spark, ["a"]), ranks)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString()
    ids_df = spark.createDataFrame([(None,), ([256],)], "ids array<int>")
    assert (
        ids_df.filter("ids IS NULL").select(byte_bpe.decode("ids", ranks)).first()[0]
        is None
    )
    with pytest.raises(Exception, match="not in the vocabulary"):
        ids_df.select(byte_bpe.decode("ids", ranks)).collect()
