from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    collect_multiset,
    create_documents_df,
    generate_random_text,
)
from trackweave.llm import byte_bpe, queries
from trackweave.llm.frames import stored


@pytest.fixture(scope="module")
def planted(spark):
    """Return 40 clean documents plus non-alphabetic ones, exact and near duplicates, and duplicate rows."""
    rng = random.Random(1)
    rows = [(i, generate_random_text(rng, 100), "xx", "ab"[i % 2]) for i in range(39)]
    rows += [
        (None, generate_random_text(rng, 100), None, None),
        (40, None, "xx", "a"),
        (41, "1 2 3", "xx", "a"),
    ]
    rows += [
        (50, *rows[0][1:]),
        (51, rows[1][1] + " more", "xx", "a"),
        rows[2],
        rows[2],
    ]
    colliding_columns = [
        "id",
        "row",
        "identity",
        "label",
        "size",
        "copies",
        "ids",
        "n_tokens",
        "score",
    ]
    return create_documents_df(spark, rows).withColumns(
        dict.fromkeys(colliding_columns, lit("x"))
    )


def test_each_stage_transforms_previous_stage_output(spark, planted, tmp_path):
    results = [planted]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        results.append(stored(stage(spark, results[-1], "")))
        assert results[-1].dtypes == planted.dtypes
    raw, filtered, exact_deduped, fuzzy_deduped, mixed = (
        collect_multiset(df.select("doc_id")) for df in results
    )
    assert raw - filtered == {(40,): 1, (41,): 1}
    assert filtered - exact_deduped == {(0,): 1, (2,): 2}
    assert exact_deduped - fuzzy_deduped == {(51,): 1}
    assert mixed.keys() < fuzzy_deduped.keys()
    assert collect_multiset(results[-1].select("source")) == {
        ("a",): 26,
        ("b",): 11,
        (None,): 3,
    }

    planted.write.parquet(f"{tmp_path}/documents.parquet")
    decoded_col = (
        byte_bpe.decode("ids", queries.encoding_ranks()).cast("string").alias("text")
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_multiset(
        encoded_df.select("doc_id", decoded_col)
    ) == collect_multiset(results[-1].select("doc_id", "text"))


def test_empty_corpus_returns_no_rows(spark, planted, tmp_path):
    planted.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
