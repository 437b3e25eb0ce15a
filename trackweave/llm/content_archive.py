"""Content-addressed web archive that stores deduplicated payloads separately from headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nvl,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from trackweave.llm.frames import column, low_disk_usage_conf, stored, text_or_empty
from trackweave.llm.warc import REVISIT_PROFILE, base32, build_head, header_field
from trackweave.operators.frames import derive, to_named_columns, null_safe_join

PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def content_address(payload: Column) -> Column:
    """Return the payload's SHA-256 digest, which is used as its storage key."""
    return unhex(sha2(payload, 256))


class ContentArchive:
    """A directory of two Parquet tables: ``payloads`` keyed by address, referenced by ``heads``.

    Archives are write-once. ``heads`` is written last, so a readable archive is always complete.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def store_records(self, records: DataFrame) -> None:
        """Archive rows with ``head`` and ``payload`` columns, such as the output of ``read_warc``.

        Extra columns and duplicate rows are preserved. Null payloads are stored as empty bytes.
        """
        payload = nvl("payload", lit(b""))
        metadata = struct(*map(column, records.drop("payload").columns))
        heads = records.select(
            metadata.alias("record"), content_address(payload).alias("address")
        )
        self._write(records.select(payload.alias("payload")), heads)

    def store_pages(
        self,
        pages: DataFrame,
        fetched_at: Column,
        min_revisit_bytes: int = 0,
        key: str = "page_id",
        url: str = "url",
        html: str = "html",
    ) -> None:
        """Archive one record per page, with its UTF-8 HTML as the payload (empty if null).

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
        largest id becomes the response and the rest become revisits of it. Null ids have the
        lowest priority. Every row produces a record, and only one of a set of duplicate rows is
        the response. Null URLs are written as ``about:blank``, and line breaks in URLs are
        percent-encoded. ``fetched_at`` is an ISO 8601 string.
        """
        payload = text_or_empty(html).cast("binary")
        captures = pages.select(
            column(key).cast("long").alias("id"),
            column(url).cast("string").alias("url"),
            fetched_at.alias("date"),
            content_address(payload).alias("address"),
            base32(sha1(payload)).alias("sha1"),
            length(payload).alias("n_bytes"),
            monotonically_increasing_id().alias("serial"),
        )
        heads = _page_heads(stored(captures), min_revisit_bytes)
        self._write(pages.select(payload.alias("payload")), heads)

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``."""
        return self._spark.read.parquet(f"{self._path}/payloads")

    def records(self) -> DataFrame:
        """The archived records, byte for byte. A lost or changed payload is an error."""
        is_valid = content_address(col("payload")) == col("address")
        checked_payloads = self.payloads().withColumn("sound", is_valid)
        heads = self._spark.read.parquet(f"{self._path}/heads")
        error_sql = (
            "raise_error('the archive lost or changed payload ' || hex(address))"
        )
        payload_sql = f"CASE WHEN address IS NULL THEN X'' WHEN sound THEN payload ELSE {error_sql} END"
        return heads.join(checked_payloads, "address", "left").selectExpr(
            "record.*", f"{payload_sql} AS payload"
        )

    def _write(self, payloads: DataFrame, heads: DataFrame) -> None:
        # Deduplicate on the payload bytes, so a hash collision shows up as a duplicate address.
        distinct_payloads = payloads.distinct().withColumn(
            "address", content_address(col("payload"))
        )
        with low_disk_usage_conf(self._spark):
            distinct_payloads.write.parquet(f"{self._path}/payloads")
            if (
                not self.payloads()
                .groupBy("address")
                .count()
                .filter("count > 1")
                .isEmpty()
            ):
                raise ValueError("different payloads have the same address")
            heads.write.parquet(f"{self._path}/heads")


def list_captures(records: DataFrame) -> DataFrame:
    """Return metadata for each response and revisit, joining revisits to their responses.

    The output has ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``,
    ``record_type``, ``refers_to`` (the response's page id) and ``url``. The digest is computed from
    the payload, and ``digest_matches`` indicates whether it matches the header. Unresolved revisits
    have null payload metadata.
    """
    fields = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "response_id": "WARC-Refers-To",
        "url": "WARC-Target-URI",
        "declared": "WARC-Payload-Digest",
    }
    metadata = stored(
        records.select(
            *(header_field(field).alias(name) for name, field in fields.items()),
            header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            base32(sha1("payload")).alias("payload_digest"),
        )
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = metadata.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_columns
    )
    targets = targets.filter("response_id IS NOT NULL").dropDuplicates(["response_id"])
    revisits = metadata.filter("record_type = 'revisit'").drop(*payload_columns)
    revisits = null_safe_join(revisits, targets, ["response_id"], "left")
    digest_matches_sql = "declared = 'sha1:' || payload_digest AS digest_matches"
    captures = responses.unionByName(revisits, allowMissingColumns=True)
    return captures.selectExpr(
        "page_id",
        *payload_columns,
        "record_type",
        "refers_to",
        "url",
        digest_matches_sql,
    )


def _page_heads(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each capture's headers and payload address. The address is null for revisits."""
    # Use a name-based UUID so that task retries write identical bytes.
    name_hash = md5(to_json(struct("id", "url", "date", "sha1", "serial")))
    hex_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    uuid_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    captures = captures.withColumn(
        "record_id", regexp_replace(name_hash, hex_pattern, uuid_template)
    )
    responses = (
        captures.filter(col("n_bytes") >= min_revisit_bytes)
        .groupBy("address")
        .agg(
            *to_named_columns(
                response="max_by(record_id, struct(id, url, serial))", n="count(*)"
            )
        )
    )
    captures = null_safe_join(captures, responses.filter("n > 1"), ["address"], "left")
    captures = derive(captures, response="nullif(response, record_id)")

    is_response = col("response").isNull()
    url = nvl("url", lit("about:blank"))
    for char in "\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    fields = {
        "WARC-Type": when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(~is_response, REVISIT_PROFILE),
        "WARC-Refers-To": col("response"),
        PAGE_ID_FIELD: col("id"),
    }
    http_header = concat(
        lit(_HTTP_HEADER), col("n_bytes").cast("string"), lit("\r\n\r\n")
    )
    head = build_head(
        fields, http_header, when(is_response, col("n_bytes")).otherwise(0)
    )
    address = when(is_response, col("address")).alias("address")
    return captures.select(struct(head.alias("head")).alias("record"), address)
