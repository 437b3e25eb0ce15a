from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    generate_fuzz_texts,
    generate_random_text,
)
from trackweave.llm import queries
from trackweave.llm.quality import QualityRules, filter_by_quality, measure_quality


def brute_force_metrics(text: str, ngram_sizes=range(2, 11)) -> dict[str, int]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_lines": len(lines),
        "line_chars": sum(map(len, lines)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "dup_line_chars": sum(map(len, lines)) - sum(map(len, set(lines))),
    }

    def get_covered_word_lengths(groups, n):
        positions = {start + k for group in groups for start in group for k in range(n)}
        return [len(words[i]) for i in positions]

    for n in ngram_sizes:
        starts_by_ngram = defaultdict(list)
        for i in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[i : i + n])].append(i)
        groups = [group for group in starts_by_ngram.values() if len(group) > 1]
        if n < 5:
            metrics[f"top_{n}gram_chars"] = max(
                [0, *(sum(get_covered_word_lengths([g], n)) for g in groups)]
            )
        else:
            metrics[f"dup_{n}gram_chars"] = sum(
                get_covered_word_lengths([group[1:] for group in groups], n)
            )
        if n == 5:
            metrics["n_repeat_words"] = len(get_covered_word_lengths(groups, n))
    return metrics


def test_metrics_match_brute_force(spark):
    fragments = [
        "a ",
        "bé ",
        "a bé c# ",
        "one two three four five six ",
        "\n",
        "\r\n",
        "\xa0",
        "<|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(fragments, 400, 30),
        "long " + "x" * 700_000,
        "ha " * 3000,
    ] * 2
    rows = collect_sorted(
        measure_quality(create_documents_df(spark, texts), carry=["doc_id"]).drop(
            "failed_rule"
        )
    )
    assert rows == [
        {"doc_id": i, **brute_force_metrics(text or "")} for i, text in enumerate(texts)
    ]


def test_failed_rule_is_reported_and_thresholds_are_inclusive(spark):
    rng = random.Random(1)
    passage, line = "a b c d e", "x" * 150
    expected = {
        generate_random_text(rng, 10): None,
        generate_random_text(rng, 9): "n_words",
        f"{passage} {generate_random_text(rng, 40)} {passage}": None,
        f"{passage} {generate_random_text(rng, 39)} {passage}": "n_repeat_words",
        f"{generate_random_text(rng, 30)}\nmenu\nmenu": "n_dup_lines",
        "\n".join(
            [line, *generate_random_text(rng, 20).split(), line]
        ): "dup_line_chars",
        " buy now ".join(generate_random_text(rng, 12).split()): "top_2gram_chars",
        " | ".join(generate_random_text(rng, 30).split()): "n_symbols",
    }
    docs = create_documents_df(spark, expected)
    assert [row["failed_rule"] for row in collect_sorted(measure_quality(docs))] == [
        *expected.values()
    ]
    filtered_df = filter_by_quality(docs, QualityRules(min_words=9))
    assert [row["doc_id"] for row in collect_sorted(filtered_df)] == [0, 1, 2]


def test_quality_query_matches_brute_force_and_agrees_with_labels(
    spark, corpus_dir, corpus, data_root
):
    rows = collect_sorted(queries.quality_rules(spark, corpus_dir))
    for doc, row in zip(corpus, rows, strict=True):
        expected = brute_force_metrics(doc["text"] or "", [5])
        assert all(row[name] == expected[name] for name in row.keys() & expected.keys())
        failed = (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert row["base_failed"] == failed and not (failed and row["kept"])
    labels = pq.read_table(data_root / "sf0.01/labels.parquet").to_pylist()
    eval_labels = [
        label for label in labels if not rows[label["doc_id"]]["base_failed"]
    ]
    n_correct = sum(
        rows[label["doc_id"]]["kept"] == label["quality"] for label in eval_labels
    )
    assert n_correct >= 0.97 * len(eval_labels)
