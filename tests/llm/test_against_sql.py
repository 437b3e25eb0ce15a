from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from tests.llm.support import collect_multiset
from trackweave.llm import duckdb_sql, queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_dedup, duckdb_sql.EXACT_DUPLICATE_GROUPS, id="exact"
        ),
        pytest.param(
            queries.ngram_jaccard, duckdb_sql.NEAR_DUPLICATE_COMPONENTS, id="near"
        ),
    ],
)
def test_query_matches_duckdb_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        result = query(spark, corpus_dir)
        assert result.columns == expected.columns
        assert collect_multiset(result) == Counter(expected.fetchall())
