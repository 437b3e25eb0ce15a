"""An exact Jaccard self-join of word shingles by vertical partitioning (Rong et al., 2017).

Shingles are ordered globally, rarest first, and the ordering is partitioned into fragments. Each
set is stored as one segment per fragment. The overlap of two sets is counted per fragment and
summed. Prefix and positional filtering (Xiao et al., 2008) limit candidates to pairs that share a
shingle early enough to meet the threshold, with no false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from trackweave.llm.frames import apply_decisions, column, row_key_columns, stored
from trackweave.llm.shingles import (
    BUCKET_GRAMS,
    GRAM_BITS,
    summarize_shingle_sets,
    find_shared_shingles,
)
from trackweave.operators.frames import derive, to_named_columns, null_safe_join
from trackweave.operators.graph import connected_components


class JaccardJoin:
    """Links documents whose Jaccard similarity is at least ``threshold``.

    Each document is represented by its set of ``width``-word shingles, split on ASCII whitespace
    with A-Z lowercased. A shorter text is one shingle. A null text or one without words has an
    empty set and no links. Duplicate rows are linked like any identical texts, and ids need not be
    unique. Shingles are compared by 57-bit hashes.

    The constructor indexes the documents in the shared folder, and the methods reuse that index.
    ``tile_sets`` and ``bucket_grams`` control task size and do not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        key: str = "doc_id",
        text: str = "text",
        tile_sets: int = 256,
        bucket_grams: int = BUCKET_GRAMS,
    ) -> None:
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        if not 0 < self._threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the width be 1 or more"
            )
        self._docs = docs
        self._key = key
        self._text = text
        self._tile_sets = tile_sets

        df = docs.select(*row_key_columns(key, text), column(text).alias("text"))
        self._members = stored(summarize_shingle_sets(df, width, ["id", "text_hash"]))
        [n_grams] = self._members.selectExpr("nvl(sum(n), 0)").first()
        shared = find_shared_shingles(
            df.select("text"), width, self._threshold, n_grams, bucket_grams
        )
        # From here on, identical sets are represented by a single node.
        self._sets = stored(shared.withColumn("node", monotonically_increasing_id()))
        self._segments = stored(self._cut_into_segments())

    def components(self) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``component_id``.

        ``component_id`` is the minimum id in the connected component, null only if all its ids are.
        """
        return self._labelled_rows().select(
            col("id").alias(self._key), col("n").alias("n_shingles"), "component_id"
        )

    def representatives(self) -> DataFrame:
        """Remove near duplicates, keeping one row with the minimum id per component."""
        return apply_decisions(self._docs, self._labelled_rows(), self._key, self._text)

    def links(self) -> DataFrame:
        """Return all links between distinct sets: ``set_a``, ``set_b``, ``overlap``, ``similarity``.

        Use ``membership`` to map sets to documents. Unlike ``components``, this must compare all
        pairs in a near-duplicate cluster, since those pairs are the output.
        """
        set_ids = self._sets.join(self._set_ids(), "set_key").select("node", "set_id")
        return (
            self._node_links.join(set_ids.toDF("a", "id_a"), "a")
            .join(set_ids.toDF("b", "id_b"), "b")
            .selectExpr("sort_array(array(id_a, id_b)) AS ids", "overlap", "similarity")
            .selectExpr("ids[0] AS set_a", "ids[1] AS set_b", "overlap", "similarity")
        )

    def membership(self) -> DataFrame:
        """Return each row's ``key`` and ``set_id`` (minimum id with that set; null if empty)."""
        joined = null_safe_join(self._members, self._set_ids(), ["set_key"], "left")
        return joined.select(col("id").alias(self._key), "set_id")

    def link_counts(self) -> DataFrame:
        """Return each row's ``key`` and ``n_links``, the number of other rows linked to it.

        Rows with identical sets are counted without generating pairs; otherwise the cost is the
        same as ``links``. A row with an empty set has no links.
        """
        by_set = self._members.filter("n > 0").groupBy("set_key")
        row_counts = by_set.agg(*to_named_columns(n_rows="count(*)"))
        nodes = self._sets.join(row_counts, "set_key").select(
            "node", "set_key", "n_rows"
        )
        edges = self._node_links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        neighbor_counts = (
            edges.join(nodes.selectExpr("node AS other", "n_rows"), "other")
            .groupBy("node")
            .agg(*to_named_columns(n_rows="sum(n_rows)"))
            .join(nodes.drop("n_rows"), "node")
        )
        grouped = row_counts.unionByName(neighbor_counts.drop("node")).groupBy(
            "set_key"
        )
        counts = grouped.agg(*to_named_columns(n_links="sum(n_rows) - 1"))
        joined = null_safe_join(self._members, counts, ["set_key"], "left")
        return joined.select(
            col("id").alias(self._key), expr("nvl(n_links, 0) AS n_links")
        )

    @cached_property
    def _node_links(self) -> DataFrame:
        self_labelled = derive(self._prefixes(self._segments), label="node")
        return stored(self._verify(self._pairs_across(self_labelled)))

    def _set_ids(self) -> DataFrame:
        return (
            self._members.filter("n > 0")
            .groupBy("set_key")
            .agg(*to_named_columns(set_id="min(id)"))
        )

    def _cut_into_segments(self) -> DataFrame:
        """Return sorted ``ranks`` per node and ``fragment``, and the rank count from there onward.

        A rank packs the floored log2 of a shingle's frequency above its hash. Each frequency bucket
        spans two fragments, so the boundaries are known without a global sort.
        """
        postings = self._sets.selectExpr("node", "n", "explode(grams) AS gram")
        rank_expr = f"shiftleft(floor(log2(count)), {GRAM_BITS}) | gram AS rank"
        ranks = (
            postings.groupBy("gram").count().filter("count > 1").selectExpr(rank_expr)
        )
        # Use a sort-merge join: Spark assumes one shingle per set and might broadcast the postings.
        segments = (
            postings.join(
                ranks.hint("merge"), expr(f"gram = (rank & {(1 << GRAM_BITS) - 1})")
            )
            .select("node", "n", "rank")
            .repartition("node")
            .groupBy(
                "node",
                "n",
                *to_named_columns(fragment=f"int(shiftright(rank, {GRAM_BITS - 1}))"),
            )
            .agg(*to_named_columns(ranks="sort_array(collect_list(rank))"))
        )
        remaining_expr = (
            "sum(size(ranks)) OVER (PARTITION BY node ORDER BY fragment DESC)"
        )
        return derive(segments, remaining=remaining_expr)

    def _prefixes(self, segments: DataFrame, *carry: str) -> DataFrame:
        """Return each node's prefix: every ``rank`` that could be the first shared with a match.

        ``reach`` is the upper bound on the matching set's size in that case.
        """
        num, den = self._threshold.as_integer_ratio()
        max_size_expr = f"(remaining - at) * {num + den} div {num} - n AS reach"
        return (
            derive(
                segments, length=f"remaining - (n * {num} + {den - 1}) div {den} + 1"
            )
            .filter("length > 0")
            .selectExpr("*", "posexplode(slice(ranks, 1, int(length))) AS (at, rank)")
            .selectExpr("rank", "node", "n", max_size_expr, *carry)
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs (``a``, ``b``) that meet the threshold, summing overlaps across fragments."""
        num, den = self._threshold.as_integer_ratio()
        segments = self._segments.select("node", "fragment", "n", "ranks")
        return (
            null_safe_join(
                pairs, segments.toDF("a", "fragment", "n_a", "ranks_a"), ["a"], "inner"
            )
            .join(segments.toDF("b", "fragment", "n_b", "ranks_b"), ["b", "fragment"])
            .groupBy("a", "b", *to_named_columns(sizes="n_a + n_b"))
            .agg(
                *to_named_columns(
                    overlap="sum(size(array_intersect(ranks_a, ranks_b)))"
                )
            )
            .filter(f"overlap * {num + den} >= sizes * {num}")
            .selectExpr(
                "a", "b", "overlap", "overlap / (sizes - overlap) AS similarity"
            )
        )

    def _pairs_with_leaders(self, prefixes: DataFrame) -> DataFrame:
        """Pair the nodes sharing a rank with one leader, the node with the largest ``reach``."""
        leaders = prefixes.groupBy("rank").agg(
            *to_named_columns(other="max(struct(reach, node, n))")
        )
        pairs = null_safe_join(prefixes, leaders, ["rank"], "inner")
        return _within_reach(pairs.filter("node != other.node"))

    def _pairs_across(self, prefixes: DataFrame) -> DataFrame:
        """Generate candidate pairs of nodes that share a rank but differ in ``label``.

        Nodes with the rank's most frequent label are never joined to each other. The remaining
        pairs are tiled to spread long posting lists across tasks.
        """
        prefixes = stored(_prune_prefixes(prefixes))
        counts = prefixes.groupBy("rank", "label").count().groupBy("rank")
        stats = counts.agg(
            *to_named_columns(top="max(struct(count, label))", size="sum(count)")
        )
        multi_label_ranks = stats.filter("size > top.count").selectExpr(
            "rank",
            "top.label AS commonest",
            f"ceil(size / {self._tile_sets}) AS n_rows",
            f"ceil((size - top.count) / {self._tile_sets}) AS n_columns",
        )
        postings = stored(
            null_safe_join(prefixes, multi_label_ranks, ["rank"], "inner")
        )
        all_postings = postings.selectExpr(
            "*",
            "pmod(xxhash64(node), n_rows) AS i",
            "explode(sequence(0, n_columns - 1)) AS j",
        )
        minority_postings = postings.filter("label != commonest").selectExpr(
            "rank",
            "struct(reach, node, n, label) AS other",
            "explode(sequence(0, n_rows - 1)) AS i",
            "pmod(xxhash64(node), n_columns) AS j",
        )
        # A broadcast join would process all tiles in the few tasks that read the postings.
        pairs = all_postings.join(minority_postings.hint("merge"), ["rank", "i", "j"])
        return _within_reach(pairs.filter("label = commonest OR label < other.label"))

    def _node_components(self) -> DataFrame:
        """Return the ``component`` of each ``set_key`` that may have a link.

        Comparing nodes with leaders connects a near-duplicate cluster in linear time. A second
        pass then only compares pairs that are still in different components.
        """
        links = self._verify(self._pairs_with_leaders(self._prefixes(self._segments)))
        labels = _connected_components(links.select("a", "b")).toDF("node", "label")

        def add_labels(df: DataFrame) -> DataFrame:
            return derive(
                null_safe_join(df, labels, ["node"], "left"), label="nvl(label, node)"
            )

        nodes = stored(add_labels(self._sets.select("set_key", "node")))
        links = self._verify(
            self._pairs_across(self._prefixes(add_labels(self._segments), "label"))
        )
        for side in "ab":
            links = links.join(
                nodes.selectExpr(f"node AS {side}", f"label AS label_{side}"), side
            )
        merges = _connected_components(links.select("label_a", "label_b")).toDF(
            "label", "component"
        )
        merged = null_safe_join(nodes, merges, ["label"], "left")
        return merged.selectExpr("set_key", "nvl(component, label) AS component")

    def _labelled_rows(self) -> DataFrame:
        """Add ``component_id`` and the keep flag ``stays``. An unlinked set forms its own group."""
        df = self._members.join(self._node_components(), "set_key", "left")
        df = stored(derive(df, set_key="nvl2(component, NULL, set_key)"))
        keys = ["component", "set_key"]
        min_row = "min(struct(id IS NULL AS missing, id, text_hash))"
        groups = (
            df.filter("n > 0")
            .groupBy(*keys)
            .agg(*to_named_columns(first=min_row, size="count(*)"))
        )
        return derive(
            null_safe_join(df, groups.filter("size > 1"), keys, "left"),
            component_id="nvl2(first, first.id, id)",
            stays="first IS NULL OR id <=> first.id AND text_hash = first.text_hash",
        )


def _prune_prefixes(prefixes: DataFrame) -> DataFrame:
    """Drop prefix entries whose size bound rules out a match with a node of another label.

    Both nodes of a pair need a ``reach`` of at least the smaller node's size. This prunes weak
    matches of a heavily duplicated text before they are compared with every duplicate.
    """
    stats = prefixes.groupBy("rank").agg(
        *to_named_columns(
            least_n="min(if(n <= reach, n, NULL))", mixed="min(label) < max(label)"
        )
    )
    postings = null_safe_join(prefixes, stats.filter("mixed"), ["rank"], "inner")
    return postings.filter("least(n, reach) >= least_n").select(prefixes.columns)


def _within_reach(pairs: DataFrame) -> DataFrame:
    eligible = pairs.filter("n <= other.reach AND other.n <= reach")
    ordered = eligible.selectExpr(
        "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    )
    return ordered.distinct()


def _connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to its component's minimum node, omitting the minimum node itself."""
    links = stored(links)
    return links if links.isEmpty() else connected_components(links)
