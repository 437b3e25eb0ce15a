"""Build WARC 1.1 (ISO 28500) records from pages, and read and write WARC files.

A record has two binary columns. ``head`` holds the raw WARC header and any HTTP header, each with
its terminating blank line; ``payload`` holds the rest of the content block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    nvl,
    octet_length,
    regexp_extract,
    rtrim,
    substring,
    substring_index,
    translate,
    zip_with,
)

from trackweave.llm.frames import split_batches, low_disk_usage_conf
from trackweave.sources.folders import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 1 << 23
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n")


def base32(hex_digest: Column) -> Column:
    """Convert a 40-digit hex SHA-1 digest to the Base32 encoding used in WARC headers."""
    starts = array(*map(lit, range(1, 40, 10)))
    parts = zip_with(
        array_repeat(hex_digest, 4),
        starts,
        lambda digest, start: lpad(conv(substring(digest, start, 10), 16, 32), 8, "0"),
    )
    conv_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    base32_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(array_join(parts, ""), conv_alphabet, base32_alphabet)


def build_head(
    fields: dict[str, Column], http_header: Column, payload_length: Column
) -> Column:
    """Build the ``head`` column for an HTTP response record, omitting null fields."""
    fields = fields | {
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + payload_length,
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def header_field(name: str, head_col: str = "head") -> Column:
    """Extract the first value of a WARC header field (case-insensitive), or null if missing."""
    header = substring_index(col(head_col).cast("string"), _BLANK_LINE.decode(), 1)
    value = regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r]*)", 1)
    return nullif(rtrim(value), lit(""))


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write records to a new directory of ``.warc.gz`` files, with one gzip member per record.

    Rows with a null head are dropped; a null payload is treated as empty. Spark's text writer
    commits the files, so task retries create no duplicates on any file system. It appends a line
    separator to each row, so the separator is set to NUL to supply each member's final zero byte.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _BATCH_BYTES):
            members = (
                gzip.compress(record, 6, mtime=0)
                for record in chunk.column(0).to_pylist()
            )
            # The last byte is the high byte of gzip's ISIZE. Append an empty member if it isn't 0.
            members = [
                (m + gzip.compress(b"", mtime=0) if m[-1] else m)[:-1] for m in members
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    payload = nvl("payload", lit(b""))
    serialized = records.filter("head IS NOT NULL").select(
        concat("head", payload, lit(_BLANK_LINE))
    )
    with low_disk_usage_conf(records.sparkSession):
        members = serialized.mapInArrow(compress, "member binary").selectExpr(
            "string(member)"
        )
        writer = members.write.option("maxRecordsPerFile", records_per_file)
        writer.text(path, compression="none", lineSep="\0")
    folder = Folder(records.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.move_in(
                f"{folder.path}/{name}", name.removesuffix("txt") + "warc.gz"
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records under ``path`` as ``file``, 0-based ``position``, ``head`` and ``payload``.

    Files may be plain or gzipped. A task holds one raw file in memory and decompresses it record by
    record. A malformed or truncated record raises an error that includes the file path.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.struct(
            dict(file="string", position="int64", head="binary", payload="binary")
        )
        rows, n_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, (head, payload) in enumerate(
                    _parse_records(file_path, content.as_py())
                ):
                    rows.append((file_path, position, head, payload))
                    if (n_bytes := n_bytes + len(head) + len(payload)) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse, "file string, position long, head binary, payload binary"
    )


def _parse_records(file_path: str, content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while line := stream.readline():
            lines = [line]
            while lines[-1].strip(b"\r\n"):
                lines.append(stream.readline())
            header = b"".join(lines)
            if not header.startswith(b"WARC/") or not (
                length_match := _CONTENT_LENGTH.search(header)
            ):
                raise ValueError("a record has no version or no length")
            block = stream.read(int(length_match[1]))
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError("a record doesn't end where its length says")
            http_end_match = _HTTP_CONTENT_TYPE.search(
                header
            ) and _END_OF_HTTP_HEADER.search(block)
            payload_start = http_end_match.end() if http_end_match else 0
            yield header + block[:payload_start], block[payload_start:]
    except (EOFError, OSError, ValueError) as error:
        raise ValueError(f"{file_path} is not a sound WARC file: {error}") from error
