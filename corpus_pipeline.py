"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. All but the last preserve the input schema,
which includes ``doc_id``, ``text``, ``lang`` and ``source``. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from trackweave.llm import byte_bpe, language
from trackweave.llm.exact_dedup import drop_exact_duplicates
from trackweave.llm.frames import stored
from trackweave.llm.mixing import SourceMixer
from trackweave.llm.ngram_jaccard import JaccardJoin
from trackweave.llm.queries import encoding_ranks, read_documents, standard_quotas
from trackweave.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled rows and drop texts clearly in no known language.

    Null texts and texts without letters are dropped. Unlabelled rows are classified like any other.
    """
    return language.filter_by_language(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including duplicate rows, keeping one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Texts without words are kept."""
    return JaccardJoin(docs, threshold=0.75, width=5).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its weight. Upsampled rows keep their id."""
    mixer = SourceMixer(docs)
    return mixer.mix(standard_quotas(mixer))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ``ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded = byte_bpe.encode(
        docs, encoding_ranks(), carry=["doc_id", "lang", "source"]
    )
    return encoded.selectExpr("*", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
