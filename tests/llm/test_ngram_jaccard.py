from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    create_documents_df,
    generate_random_text,
)
from trackweave.llm import ngram_jaccard
from trackweave.llm.ngram_jaccard import JaccardJoin
from trackweave.llm.shingles import _scatter


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = generate_random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate chains and trees of edited texts, so many pairs fall just above or below the threshold."""
    texts = []
    shared_prefix = generate_random_text(rng, 40)
    for _ in range(8):
        variants = [generate_random_text(rng, rng.randint(30, 90))]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng, rng.choice(variants[-4:]), rng.randint(0, 3))
            )
        texts += variants
    texts += [
        f"{shared_prefix} {generate_random_text(rng, rng.randint(1, 14))}"
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    boundary_cases = [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "WORD",
        "Two\nWords",
        "É",
        "é",
    ]
    return rng.sample(texts, len(texts)) + boundary_cases + 2 * EDGE_CASE_TEXTS


@pytest.mark.parametrize(("threshold", "width"), [("0.75", 5), ("0.9", 2)])
def test_components_and_links_match_brute_force(spark, threshold, width):
    texts = generate_near_duplicates(random.Random(width))
    sets, labels, links = (
        [shingles(text, width) for text in texts],
        list(range(len(texts))),
        set(),
    )
    n_links = Counter(dict.fromkeys(range(len(texts)), 0))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and len(a & b) >= Fraction(threshold) * len(a | b):
            n_links.update((i, j))
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
            links |= (
                {(*sorted((sets.index(a), sets.index(b))), len(a & b))}
                if a != b
                else set()
            )

    docs = create_documents_df(spark, texts).repartition(5)
    join = JaccardJoin(docs, float(threshold), width, tile_sets=4, bucket_grams=1000)
    assert collect_multiset(join.components()) == Counter(
        zip(range(len(sets)), map(len, sets), labels)
    )
    assert collect_multiset(join.links().drop("similarity")) == Counter(links)
    assert collect_multiset(join.link_counts()) == Counter(n_links.items())
    assert collect_multiset(join.membership()) == Counter(
        enumerate(sets.index(s) if s else None for s in sets)
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    base_text = generate_random_text(rng, 200)
    long_text = generate_random_text(rng, 150_000)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(2000)] + [
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    components = JaccardJoin(create_documents_df(spark, texts)).components()
    assert collect_multiset(components.select("component_id")) == {
        (0,): 2000,
        (2000,): 2,
    }
    assert sum(pair_counts) < 5 * len(texts)


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    rows = [(2, "a b"), (2, "a b"), (2, "c"), (3, "A  B"), (None, "C"), (None, "d")]
    rows += [(5, ""), (6, "")]
    deduped_df = (
        JaccardJoin(create_documents_df(spark, rows))
        .representatives()
        .select("doc_id", "text")
    )
    assert collect_multiset(deduped_df) == Counter(
        [(2, "a b"), (2, "c"), (None, "d"), (5, ""), (6, "")]
    )


def test_shuffle_bytes_per_shingle_are_bounded_regardless_of_bucket_count():
    # Each synthetic text has 400 shingles that appear in no other text.
    texts = [" ".join(f"w{i}x{j}" for j in range(404)) for i in range(500)]
    for n_buckets in (8, 1000):
        batches = _scatter(5, n_buckets, iter([pa.record_batch({"text": texts})]))
        assert sum(batch.nbytes for batch in batches) < 9 * 400 * len(texts)


def test_below_threshold_documents_are_not_paired_with_entire_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_within_reach = ngram_jaccard._within_reach

    def within_reach_spy(pairs):
        pair_counts.append(pairs.count())
        return original_within_reach(pairs)

    def make_variant(doc_id: int, edit_positions: range) -> str:
        # Synthetic text with a document-specific word at each edited position.
        return " ".join(
            f"own{doc_id}" if pos in edit_positions else f"w{pos}" for pos in range(104)
        )

    monkeypatch.setattr(ngram_jaccard, "_within_reach", within_reach_spy)
    texts = [
        make_variant(i, range(1) if i < 100 else range(5 + i % 20, 85, 20))
        for i in range(200)
    ]
    components = (
        JaccardJoin(create_documents_df(spark, texts))
        .components()
        .select("component_id")
    )
    assert collect_multiset(components) == Counter(
        (0 if i < 100 else i,) for i in range(200)
    )
    assert sum(pair_counts) < 30 * len(texts)
