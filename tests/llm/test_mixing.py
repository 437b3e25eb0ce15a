from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_multiset, create_documents_df, collect_sorted
from trackweave.llm import queries
from trackweave.llm.mixing import SourceMixer, allocate_budget


def reference_budget_allocation(sizes: dict, weights: dict, budget: int) -> dict:
    """Allocate by weight, repeatedly capping sources at three epochs and reallocating the rest."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = Fraction(budget - sum(capped.values()))
        targets = {
            source: remaining * w / sum(uncapped_weights.values())
            for source, w in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in targets if targets[s] > 3 * sizes[s]
            }
        ):
            return targets | capped
        capped |= newly_capped


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 5)), max_size=6),
    st.integers(0, 600),
)
def test_budget_allocation_matches_iterative_reference(sources, budget):
    sizes, weights = (
        {i: source[k] for i, source in enumerate(sources)} for k in (0, 1)
    )
    assert allocate_budget(sizes, weights, budget, 3) == reference_budget_allocation(
        sizes, weights, budget
    )


def test_query_meets_each_target_within_half_a_document(spark, corpus_dir, corpus):
    by_source = defaultdict(list)
    for doc, row in zip(
        corpus, collect_sorted(queries.source_mix(spark, corpus_dir)), strict=True
    ):
        assert row["size"] == len((doc["text"] or "").encode().split())
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
        by_source[doc["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    weights = dict(zip([*sorted(filter(None, sizes)), None], cycle([5, 2, 1])))
    for source, target in reference_budget_allocation(
        sizes, weights, sum(sizes.values())
    ).items():
        rows = by_source[source]
        assert {(r["source_size"], r["target"]) for r in rows} == {
            (sizes[source], float(target))
        }
        assert (
            abs(sum(r["taken"] for r in rows) - target)
            <= (max(r["size"] for r in rows) + 1) / 2
        )


def test_samples_are_nested_and_independent_of_partitioning_and_bucket_size(spark):
    rng = random.Random(1)
    sources = ["hot", "hot", "é", "Z", None]
    rows = [
        (i, "w " * rng.randint(1, 9), None, rng.choice(sources)) for i in range(3000)
    ]
    docs = create_documents_df(spark, [*rows, *rows[:50], (None, "no id", None, "Z")])
    mixer = SourceMixer(docs)
    repartitioned_mixer = SourceMixer(docs.repartition(7))
    assert list(mixer.sizes) == ["Z", "hot", "é", None]

    targets = {"hot": 1000, "é": 7000, None: mixer.sizes[None]}
    mixed = collect_multiset(mixer.mix(mixer.quotas(targets)))
    assert mixed == collect_multiset(
        repartitioned_mixer.mix(repartitioned_mixer.quotas(targets, bucket_bits=3))
    )
    sampled_sizes = Counter()
    for _, text, _, source in mixed.elements():
        sampled_sizes[source] += len(text.split())
    assert all(
        abs(sampled_sizes[source] - targets.get(source, 0)) <= 9 for source in sources
    )
    halved_targets = {source: target / 2 for source, target in targets.items()}
    assert collect_multiset(mixer.mix(mixer.quotas(halved_targets))) < mixed
    with pytest.raises(ValueError, match="more than 3 values"):
        SourceMixer(docs, max_sources=3)


def test_long_document_is_never_partially_sampled(spark):
    mixer = SourceMixer(create_documents_df(spark, ["w " * 600_000]))
    sampled_sizes = [
        mixer.report(mixer.quotas({None: n})).first().taken for n in (299_999, 300_000)
    ]
    assert sampled_sizes == [0, 600_000]
