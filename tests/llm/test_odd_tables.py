"""Contract tests for all operators: empty input, nulls, duplicate rows and column name collisions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, expr, lit

from tests.llm.support import create_documents_df
from trackweave.llm import (
    byte_bpe,
    language,
    licenses,
    personal_data,
    quality,
    token_counts,
)
from trackweave.llm.exact_dedup import find_copies
from trackweave.llm.mixing import SourceMixer
from trackweave.llm.ngram_jaccard import JaccardJoin
from trackweave.llm.queries import standard_quotas

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
MERGES = token_counts.MergeTable([(b"a", b"b")], ["<end>"])

PER_ROW_OPERATORS = {
    "encode": lambda docs, **kwargs: byte_bpe.encode(docs, BYTE_RANKS, **kwargs),
    "identify": lambda docs, **kwargs: language.identify(
        docs, language.train(docs), **kwargs
    ),
    "scan_licenses": licenses.scan_licenses,
    "prefix_counts": lambda docs, **kwargs: token_counts.prefix_counts(
        docs, MERGES, **kwargs
    ),
    "count_tokens": lambda docs, **kwargs: token_counts.count_tokens(
        docs, MERGES, 3, **kwargs
    ),
    "measure_quality": quality.measure_quality,
    "find_personal_data": personal_data.find_personal_data,
    "redact": personal_data.redact,
}
OPERATORS = PER_ROW_OPERATORS | {
    "find_copies": find_copies,
    "components": lambda docs: JaccardJoin(docs).components(),
    "mix": lambda docs: (mixer := SourceMixer(docs)).report(standard_quotas(mixer)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_input_row_with_stable_schema(spark, name):
    empty_result = OPERATORS[name](create_documents_df(spark, []))
    assert empty_result.collect() == []
    docs = create_documents_df(
        spark, [(None,), (None,), (1, "", "en", "s"), *[(2, "ab c", "en", None)] * 2]
    )
    colliding_columns = {
        *empty_result.columns,
        "id",
        "n",
        "row",
        "label",
        "digest",
        "draw",
        "a.b",
    } - {"doc_id"}
    result = OPERATORS[name](
        docs.withColumns(dict.fromkeys(colliding_columns, lit("x")))
    )
    assert result.dtypes == empty_result.dtypes
    assert sorted(str(row.doc_id) for row in result.collect()) == [
        "1",
        "2",
        "2",
        "None",
        "None",
    ]


@pytest.mark.parametrize("name", PER_ROW_OPERATORS)
def test_passes_through_columns_unless_overwritten_and_accepts_invalid_utf8(
    spark, name
):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = create_documents_df(spark, [""]).withColumn(
        "text", expr("string(X'61FF62')")
    )
    output_columns = PER_ROW_OPERATORS[name](docs, carry=[]).columns
    extra_columns = {
        output_columns[0]: lit("x"),
        "a.`b": array(lit(1)),
        "carried_0": lit(None),
    }
    docs = docs.withColumns(extra_columns)
    result = PER_ROW_OPERATORS[name](docs, carry=docs.columns)
    assert sorted(result.columns) == sorted({*docs.columns, *output_columns})
    assert (row := result.drop("text").first())["a.`b"] == [1] and row[
        output_columns[0]
    ] != "x"
