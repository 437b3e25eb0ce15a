"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re

from tests.llm.support import (
    create_documents_df,
    collect_sorted,
    generate_fuzz_texts,
    sha256,
)
from trackweave.llm import queries
from trackweave.llm.personal_data import find_personal_data, redact


def is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(
        digit * 2 - 9 * (digit > 4) if i % 2 else digit
        for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def test_base_spans_match_regex_reference(spark, corpus, tmp_path):
    fragments = [
        *"@.+- ()aZ_é٣😀0179",
        "255",
        "256.",
        "1.2.",
        "@b.c",
        "4111 ",
        "1111",
        "+49 30",
        "0000",
    ]
    texts = [doc["text"] for doc in corpus] + generate_fuzz_texts(fragments, 4000, 25)
    texts += generate_fuzz_texts(["4111", "1111", "18", "0", " ", "-"], 1500, 12)
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(queries.personal_data(spark, tmp_path))
    for text, row in zip(texts, rows, strict=True):
        base_spans = []
        for kind, (pattern, is_valid) in PATTERNS.items():
            matches = [
                match
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            assert row[f"n_{kind}"] == len(matches), text
            base_spans += [f"{kind}:{match.start()}:{match.end()}" for match in matches]
        assert row["base_sha256"] == sha256(",".join(base_spans)), text
        assert row["spans"].startswith(",".join(base_spans))
        assert not row["spans"] or re.search("[0-9@]", text)
    assert all(sum(row[f"n_{kind}"] for row in rows) > 20 for kind in PATTERNS)


def test_redacts_by_format_and_context_and_ignores_near_misses(spark):
    expected_redactions = {
        "see ftp://ann:pw1@files.example.org/x": "see ftp://[LOGIN]/x",
        "IBAN: DE89 3704 0044 0532 0130 00 is mine": "IBAN: [IBAN] is mine",
        "SSN 123-45-6789, acct #00123456.": "SSN [SSN], acct #[ACCOUNT].",
        'DB_PASSWORD = "made-up-1234"': 'DB_PASSWORD = "[SECRET]"',
        "Tel. (030) 555 0100.": "Tel. [LOCAL_PHONE].",
        "é from 2001:db8::8a2e:7334.": "é from [IPV6].",
        "+1 (202) 555-0100 or a@b.example": "[PHONE] or [EMAIL]",
    }
    clean_texts = [
        "IBAN DE88 3704 0044 0532 0130 00",
        "ssn 000-45-6789",
        "the secret ingredient1, password: required",
        "hotel 12345678 at 12:30:45, std::vector, https://example.org/a@",
    ]
    rows = collect_sorted(
        redact(create_documents_df(spark, [*expected_redactions, *clean_texts, None]))
    )
    assert [row["redacted"] for row in rows] == [
        *expected_redactions.values(),
        *clean_texts,
        "",
    ]


def test_long_runs_of_anchors_take_linear_time(spark):
    runs = [
        anchor * 60_000
        for anchor in ("1", "a@", "+1", ":", "a", "tel ", "token=", "://")
    ]
    docs = create_documents_df(
        spark, [f"{run} x@y.example" for run in runs] + ["0" * 9000 + "1.2.3.4"]
    )
    kinds = [
        [span["kind"] for span in row["spans"]]
        for row in collect_sorted(find_personal_data(docs))
    ]
    assert kinds == [["email"]] * len(runs) + [["ip"]]
