"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is a leaf that sorts its digests into runs. In each round, groups of ``fan_in``
adjacent nodes in a binomial tree send their runs to the group's first node, which merges them and
keeps the entry with the smallest identifier for each text. Each round reduces the node count and
the digest range per run by the same factor. As a result, runs never grow, and even a text with a
billion duplicates has at most ``fan_in`` entries in any merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from trackweave.llm.frames import (
    apply_decisions,
    broadcast_if_small,
    row_key_columns,
    stored,
    text_or_empty,
)
from trackweave.operators.frames import to_named_columns, null_safe_join

Normalizer = Callable[[Column], Column]

_DIGEST_PREFIX_BITS = 60


def unchanged(text: Column) -> Column:
    return text


def find_copies(
    docs: DataFrame,
    keep: str = "smallest",
    normalize: Normalizer = unchanged,
    key: str = "doc_id",
    text: str = "text",
    fan_in: int = 8,
    entries_per_run: int = 2048,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Among rows with identical text after ``normalize``, the one with the ``smallest`` or
    ``largest`` integer id is kept. Null text is treated as empty, and null ids have the lowest
    priority. Exactly one row per group is kept, even if that row is itself duplicated.

    Every merge verifies matching digests by length and a second hash. With ``compare_texts``, a
    final check compares duplicates byte for byte with the kept row and raises on a mismatch.
    """
    decisions = _build_dedup_decisions(
        docs, keep, normalize, key, text, fan_in, entries_per_run, compare_texts
    )
    sha256 = expr("lower(hex(digest.sha256)) AS text_sha256")
    return decisions.select(
        col("id").alias(key), "keep_id", "group_size", "kept", sha256
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalize: Normalizer = unchanged,
    key: str = "doc_id",
    text: str = "text",
    fan_in: int = 8,
    entries_per_run: int = 2048,
    compare_texts: bool = True,
) -> DataFrame:
    """Return one row per distinct text, as selected by ``find_copies``."""
    decisions = _build_dedup_decisions(
        docs, keep, normalize, key, text, fan_in, entries_per_run, compare_texts
    )
    duplicates = decisions.filter("group_size > 1").withColumnRenamed("kept", "stays")
    return apply_decisions(docs, duplicates, key, text)


def _digest(text: Column) -> Column:
    return struct(
        unhex(sha2(text, 256)).alias("sha256"),
        octet_length(text).alias("n_bytes"),
        xxhash64(text).alias("witness"),
    )


def _build_dedup_decisions(
    docs: DataFrame,
    keep: str,
    normalize: Normalizer,
    key: str,
    text: str,
    fan_in: int,
    entries_per_run: int,
    compare_texts: bool,
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be smallest or largest")
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two")
    normalized = coalesce(normalize(text_or_empty(text)), lit(""))
    hashed_df = stored(
        docs.select(
            *row_key_columns(key, text),
            _digest(normalized).alias("digest"),
            spark_partition_id().alias("leaf"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    # Bitwise NOT reverses the sort order, so the largest id gets the smallest identifier.
    invert_op = "~" if keep == "largest" else ""
    identifier = expr(f"struct(id IS NULL AS missing, {invert_op}id AS rank, serial)")
    merged_df = _merge_tree(
        hashed_df.withColumn("identifier", identifier), fan_in, entries_per_run
    )
    duplicate_groups = stored(
        merged_df.filter("n > 1").selectExpr(
            "digest",
            f"{invert_op}identifier.rank AS keep_id",
            "identifier.serial AS keep_serial",
            "n",
        )
    )
    duplicate_groups = broadcast_if_small(duplicate_groups, duplicate_groups.count())
    if compare_texts:
        texts = docs.select(*row_key_columns(key, text), normalized.alias("text"))
        _check_digest_collisions(texts, duplicate_groups)
    return hashed_df.join(duplicate_groups, "digest", "left").selectExpr(
        "id",
        "text_hash",
        "digest",
        "nvl2(n, keep_id, id) AS keep_id",
        "nvl(n, 1) AS group_size",
        "nvl(serial = keep_serial, true) AS kept",
    )


def _merge_tree(hashed_df: DataFrame, fan_in: int, entries_per_run: int) -> DataFrame:
    """Return each ``digest`` with its smallest ``identifier`` and its row count ``n``."""
    leaf_stats = (
        hashed_df.groupBy("leaf")
        .count()
        .selectExpr("nvl(max(leaf), 0)", "nvl(max(count), 1)")
    )
    last_node, max_leaf_rows = leaf_stats.first()
    prefix_bits = ((max_leaf_rows - 1) // entries_per_run).bit_length()

    prefix_sql = f"bigint(conv(substr(hex(digest.sha256), 1, {_DIGEST_PREFIX_BITS // 4}), 16, 10))"
    runs = (
        hashed_df.groupBy("leaf", "digest")
        .agg(*to_named_columns(identifier="min(identifier)", n="count(*)"))
        .withColumn("place", expr(prefix_sql))
        .groupBy(
            *to_named_columns(
                node="leaf",
                part=f"shiftright(place, {_DIGEST_PREFIX_BITS - prefix_bits})",
            )
        )
        .agg(
            *to_named_columns(
                run="sort_array(collect_list(struct(place, digest, identifier, n)))"
            )
        )
    )
    while last_node:
        last_node = last_node // fan_in
        prefix_bits = prefix_bits + fan_in.bit_length() - 1
        runs = _merge_round(runs, fan_in, prefix_bits)
    # Plain inline would add an empty-run filter, and Catalyst would duplicate the merge inside it.
    return runs.selectExpr("inline_outer(run)")


def _merge_round(runs: DataFrame, fan_in: int, prefix_bits: int) -> DataFrame:
    """Split each run by its digests' first ``prefix_bits`` bits and merge at the parent node."""
    filter_sql = f"filter(run, entry -> shiftright(entry.place, {_DIGEST_PREFIX_BITS - prefix_bits}) = p)"
    parts_sql = f"""transform(sequence(part * {fan_in}, part * {fan_in} + {fan_in - 1}),
                          p -> named_struct('part', p, 'run', {filter_sql}))"""
    # Sorting concatenated runs is a k-way merge: Timsort detects the runs and only merges them.
    merged_df = (
        runs.selectExpr(f"node div {fan_in} AS node", f"inline({parts_sql})")
        .filter("size(run) > 0")
        .groupBy("node", "part")
        .agg(*to_named_columns(run="sort_array(flatten(collect_list(run)))"))
    )
    group_starts_sql = "filter(sequence(0, size(run) - 1), i -> i = 0 OR run[i].digest != run[i - 1].digest)"
    group_indices_sql = "sequence(head, nvl(get(heads, k + 1), size(run)) - 1)"
    dedup_sql = f"""transform(heads, (head, k) -> named_struct(
        'place', run[head].place,
        'digest', run[head].digest,
        'identifier', run[head].identifier,
        'n', aggregate({group_indices_sql}, 0L, (total, i) -> total + run[i].n))) AS run"""
    return merged_df.selectExpr("*", f"{group_starts_sql} AS heads").selectExpr(
        "node", "part", dedup_sql
    )


def _check_digest_collisions(texts: DataFrame, duplicate_groups: DataFrame) -> None:
    duplicates = stored(
        texts.withColumn("digest", _digest(col("text")))
        .join(duplicate_groups, "digest")
        .selectExpr("keep_serial", "id", "id <=> keep_id AS keeps", "text")
    )
    canonical_texts = (
        duplicates.filter("keeps")
        .groupBy("keep_serial")
        .agg(*to_named_columns(kept_text="min(text)"))
    )
    collisions = null_safe_join(
        duplicates, canonical_texts, ["keep_serial"], "inner"
    ).filter("text != kept_text")
    n_collisions, example_id = collisions.selectExpr("count(*)", "min(id)").first()
    if n_collisions:
        raise ValueError(
            f"document {example_id} shares its digest with a different text"
        )
