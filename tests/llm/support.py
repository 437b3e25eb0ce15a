"""Synthetic test documents and helpers for comparing results."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DOCUMENTS_SCHEMA = pa.schema(
    dict(doc_id="int64", text="string", lang="string", source="string")
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "word",
    "  two  words  ",
    "12345 67.8 !!!",
    "\x00 nul\x00 \x1c\x1f \x85 \xa0   　end",
    "Straße İstanbul ǅ ÉCOLE é 中文字符 😀👍🏽 \U0010ffff",
    "it's they're we'll I'M ''s 'd'm' 'r",
    "a line\na line\r\na line\n\n \n \n",
]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts (ids start at 0) or tuples of the leading columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def collect_sorted(df) -> list[dict]:
    """Collect the rows as dicts, sorted by the first column."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def generate_random_text(
    rng: random.Random, n_words: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def generate_fuzz_texts(
    fragments: list[str], n_texts: int, max_fragments: int, seed: int = 0
) -> list[str]:
    """Generate texts by randomly concatenating fragments chosen to trigger boundary edge cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]
