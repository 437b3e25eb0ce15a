"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, sha2, size

from trackweave.llm import byte_bpe, language, quality
from trackweave.llm.content_archive import ContentArchive, list_captures
from trackweave.llm.exact_dedup import find_copies
from trackweave.llm.licenses import scan_licenses
from trackweave.llm.mixing import Quota, SourceMixer, allocate_budget
from trackweave.llm.ngram_jaccard import JaccardJoin
from trackweave.llm.personal_data import find_personal_data
from trackweave.llm.pieces import tokenizer_file
from trackweave.llm.token_counts import MergeTable, count_tokens
from trackweave.llm.warc import read_warc, write_warc
from trackweave.operators.frames import derive
from trackweave.sources.scratch import create_work_folder

ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_MERGES = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3
# Placeholder, since the pages table has no fetch timestamp.
UNKNOWN_FETCH_TIME = "1970-01-01T00:00:00Z"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def encoding_ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(tokenizer_file(ENCODING_RANKS))


def standard_quotas(mixer: SourceMixer) -> list[Quota]:
    """Return quotas for a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    weights = dict(zip(mixer.sizes, cycle(SOURCE_WEIGHTS)))
    return mixer.quotas(
        allocate_budget(mixer.sizes, weights, sum(mixer.sizes.values()), MAX_EPOCHS)
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    ranks = encoding_ranks()
    return byte_bpe.encode(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        expr("sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256"),
        sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, choosing the largest ID in each group to keep."""
    return find_copies(read_documents(spark, data_dir), keep="largest")


def ngram_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(
        read_documents(spark, data_dir), threshold=0.75, width=5
    ).components()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from model training."""
    docs = derive(
        read_documents(spark, data_dir), held_out="crc32(string(doc_id)) % 3 <=> 1"
    )
    model = language.train(docs.filter("NOT held_out"))
    return language.identify(docs, model, carry=["doc_id", "held_out"])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document's licenses. The baseline matches three common license names exactly."""
    baseline_expr = """filter(spans, span -> span.edits = 0
        AND span.notice IN ('mit license', 'apache license', 'general public license'))"""
    return derive(
        scan_licenses(read_documents(spark, data_dir)), base=baseline_expr
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and how many of its characters fit in the context window."""
    merge_table = MergeTable.read(tokenizer_file(COUNTING_MERGES))
    return count_tokens(read_documents(spark, data_dir), merge_table, CONTEXT_TOKENS)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality checks on each document. The baseline checks word count and repeated windows."""
    return quality.measure_quality(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "nvl(failed_rule IN ('n_words', 'n_repeat_words'), false) AS base_failed",
        "failed_rule IS NULL AS kept",
        "failed_rule",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans per document. The baseline is the four kinds that need no context keyword."""
    kinds = ("email", "ip", "card", "phone")
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    baseline_expr = spans_template.format(
        f"filter(spans, span -> span.kind IN {kinds})"
    )
    return find_personal_data(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans.kind, k -> k = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({baseline_expr}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pages in a content-addressed archive, export it to WARC, and list the captures."""
    work_dir = create_work_folder(spark, "warc")
    archive = ContentArchive(spark, f"{work_dir}/archive")
    archive.store_pages(
        spark.read.parquet(f"{data_dir}/pages.parquet"), lit(UNKNOWN_FETCH_TIME)
    )
    write_warc(archive.records(), f"{work_dir}/files")
    return list_captures(read_warc(spark, f"{work_dir}/files"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    mixer = SourceMixer(read_documents(spark, data_dir))
    return mixer.report(standard_quotas(mixer))
