from __future__ import annotations

import random
import re

from tests.llm.support import (
    create_documents_df,
    collect_sorted,
    generate_fuzz_texts,
    generate_random_text,
)
from trackweave.llm import queries
from trackweave.llm.licenses import scan_licenses

BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_base_notice_positions_match_naive_word_search(spark, corpus, tmp_path):
    fragments = [
        "MIT",
        "mit ",
        "Apache",
        "general_public",
        " License",
        " licence",
        *" \n-é\xa0s1",
    ]
    texts = (
        [doc["text"] for doc in corpus]
        + generate_fuzz_texts(fragments, 1500, 12)
        + ["MIT license " * 3000]
    )
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, row in zip(
        texts, collect_sorted(queries.license_scan(spark, tmp_path)), strict=True
    ):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        labels_by_position = {
            i: label
            for phrase, label in BASE_NOTICES.items()
            for i, word in enumerate(words)
            if phrase.startswith(word)
            and words[i : i + len(phrase.split())] == phrase.split()
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert row["first_word"] == min(labels_by_position, default=None)
        assert row["last_word"] == max(labels_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))
        assert (row["score"] > 0) == bool(row["labels"]) and row["score"] <= 1
        assert not row["labels"] or re.search("(?i)licen[cs]e|rights reserved", text)


def test_fuzzy_matches_report_spans_and_edit_distances(spark):
    notice = "permission is hereby granted free of charge"
    rng = random.Random(1)
    cases = []
    # Inject synthetic typos into the notice.
    for _ in range(300):
        corrupted = notice
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(1, len(corrupted) - 1)
            typo = rng.choice(["", "x", "é"])
            corrupted = corrupted[:pos] + typo + corrupted[pos + rng.randint(0, 1) :]
        cases.append(
            (f"😀 {generate_random_text(rng, 3)}... ", " ".join(corrupted.split()))
        )
    docs = create_documents_df(
        spark, [f"{prefix}{text.replace(' ', ', ')}! The end" for prefix, text in cases]
    )
    for (prefix, corrupted), row in zip(
        cases, collect_sorted(scan_licenses(docs, {"mit": [notice]}))
    ):
        edits = edit_distance(notice, corrupted)
        end = len(prefix + corrupted) + corrupted.count(" ")
        span = dict(
            label="mit", notice=notice, word=4, start=len(prefix), end=end, edits=edits
        )
        assert row["spans"] == ([span] if edits <= 3 else [])


def test_detects_other_licenses_and_spelling_variants(spark):
    expected = {
        "Licensed under CC BY-NC 4.0. All rigths reserved, all rights reservd": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
        "under the Mozila Public Licence": ["mpl"],
        "the MIT Licence": ["mit"],
        "please submit license plates": [],
    }
    rows = collect_sorted(scan_licenses(create_documents_df(spark, expected)))
    assert [row["labels"] for row in rows] == list(expected.values())
