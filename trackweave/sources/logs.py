"""Read and write recorded sensor logs: one UTF-8 text file per object, named ``<log_id>.log``."""

from __future__ import annotations

import codecs
import re
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from trackweave.operators.frames import derive, force_evaluation, union
from trackweave.operators.ordered import with_preceding_aggregates
from trackweave.sources.folders import ANY_FILE_AGE, Folder
from trackweave.sources.scratch import materialize

_LOG_ID_PATTERN = r"(?:^|/)(-?\d+)\.\w+$"
_WHOLE_FILE_BYTES = 32 << 20


def read_sensor_log(
    spark: SparkSession, folder: str, whole_file_bytes: int = _WHOLE_FILE_BYTES
) -> DataFrame:
    """Read all logs as rows of ``log_id``, ``seq`` (zero-based line number) and the raw ``line``.

    Lines end at LF, CRLF or CR. A file of up to ``whole_file_bytes`` is numbered by the task that
    reads it, with no shuffle; a larger one is split across tasks and numbered afterwards. Both
    approaches produce the same rows.
    """
    files = spark.read.text(folder, wholetext=True)
    is_large = f"_metadata.file_size > {whole_file_bytes}"
    lines = _explode_lines(files.filter(f"NOT {is_large}"))
    if files.filter(is_large).isEmpty():
        return lines
    return lines.union(
        _number_split_lines(
            _with_split_metadata(spark.read.text(folder).filter(is_large))
        )
    )


def stream_sensor_log(
    spark: SparkSession,
    folder: str,
    max_bytes_per_trigger: int = 1 << 36,
    whole_file_bytes: int = _WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream lines from log files arriving in a folder. Files must be complete when moved in.

    Each micro-batch holds whole files; ``number_lines`` converts it to ``read_sensor_log`` rows.
    """

    def stream_files(wholetext: bool) -> DataFrame:
        reader = spark.readStream.options(
            maxBytesPerTrigger=max_bytes_per_trigger, **ANY_FILE_AGE
        )
        is_small = f"_metadata.file_size <= {whole_file_bytes}"
        return reader.text(folder, wholetext).filter(f"({is_small}) = {wholetext}")

    return union(
        _explode_lines(stream_files(wholetext=True)),
        _with_split_metadata(stream_files(wholetext=False)),
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Assign ``seq`` to lines of large files. The batch must not be repartitioned or reordered."""
    numbered = batch.filter("seq IS NOT NULL").drop("path", "split")
    unnumbered = batch.filter("seq IS NULL")
    return (
        numbered
        if unnumbered.isEmpty()
        else numbered.union(_number_split_lines(unnumbered.drop("seq")))
    )


def find_empty_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``log_id`` of each empty file. Scans skip these, so a task lists the folder."""
    uri = Folder(spark, folder).uri()

    def list_empty_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_filesystem(uri)
        entries = fs.get_file_info(FileSelector(base_path))
        names = [entry.base_name for entry in entries if entry.size == 0]
        yield pa.record_batch([pa.array(names, pa.string())], ["name"])

    names = spark.range(1, numPartitions=1).mapInArrow(list_empty_files, "name STRING")
    return _with_log_id(names.filter("NOT name RLIKE '^[._]'"), "name").select("log_id")


def write_log_files(logs: DataFrame, folder: str) -> None:
    """Write each row's ``log_text`` to a new file named by its ``log_id``, from the executors."""
    uri = Folder(logs.sparkSession, folder).create().uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_filesystem(uri)
        for batch in batches:
            for log_id, text in zip(batch["log_id"].to_pylist(), batch["log_text"]):
                _write_atomically(
                    fs, base_path, f"{log_id}.log", text.as_buffer() or b""
                )
            yield batch.select(["log_id"])

    force_evaluation(
        logs.select("log_id", "log_text").mapInArrow(write_partition, "log_id BIGINT")
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )


def _write_atomically(
    fs: FileSystem, folder: str, name: str, content: pa.Buffer | bytes
) -> None:
    """Write a hidden staging file that readers skip, then rename it. Idempotent on task retry."""
    if fs.get_file_info(f"{folder}/{name}").is_file:
        with fs.open_input_stream(f"{folder}/{name}") as existing:
            if existing.read() != bytes(content):
                raise FileExistsError(f"{folder}/{name} exists with other content")
        return
    staging_path = f"{folder}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(staging_path) as file:
        file.write(content)
    fs.move(staging_path, f"{folder}/{name}")


def _with_log_id(files: DataFrame, path_column: str) -> DataFrame:
    log_id_expr = (
        f"try_cast(regexp_extract({path_column}, r'{_LOG_ID_PATTERN}') AS BIGINT)"
    )
    error_expr = f"raise_error('not named after a log id: ' || {path_column})"
    return derive(files, log_id=f"coalesce({log_id_expr}, {error_expr})")


def _explode_lines(files: DataFrame) -> DataFrame:
    # Strip the trailing line terminator so that it doesn't produce an extra empty line.
    eol_length = r"if(endswith(value, '\r\n'), 2, int(endswith(value, '\r') OR endswith(value, '\n')))"
    lines_expr = rf"split(left(value, length(value) - {eol_length}), '\r\n|\r|\n')"
    return (
        _with_log_id(files.filter("value != ''"), "_metadata.file_name")
        .selectExpr("log_id", f"posexplode({lines_expr}) AS (place, line)")
        .selectExpr("log_id", "bigint(place) AS seq", "line")
    )


def _with_split_metadata(lines: DataFrame) -> DataFrame:
    return _with_log_id(lines, "_metadata.file_name").selectExpr(
        "log_id",
        "value AS line",
        "_metadata.file_block_start AS split",
        "_metadata.file_path AS path",
    )


def _number_split_lines(lines: DataFrame) -> DataFrame:
    # Ids increase within each input split. Materialize them, as the numbering reads them twice.
    with_ids = materialize(derive(lines, place="monotonically_increasing_id()"))
    numbered = with_preceding_aggregates(
        with_ids, ["log_id"], ["place"], "split", total={"seq": "1"}
    )

    # The line reader strips the byte-order mark, so check each file's first bytes to restore it.
    def find_logs_with_bom(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_bom = pa.array(
                map(_starts_with_bom, batch["path"].to_pylist()), pa.bool_()
            )
            yield batch.select(["log_id"]).filter(has_bom)

    bom_logs = (
        with_ids.select("log_id", "path")
        .distinct()
        .mapInArrow(find_logs_with_bom, "log_id BIGINT")
    )
    bom_logs = derive(bom_logs, seq="0L", mark=r"'\uFEFF'")
    joined = numbered.join(bom_logs, ["log_id", "seq"], "left")
    return joined.selectExpr("log_id", "seq", "nvl(mark || line, line) AS line")


def _starts_with_bom(uri: str) -> bool:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path) as file:
        return file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
