"""Read WARC files (ISO 28500) and parse their records into columns."""

import gzip
import io
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from pricepact.llm.expressions import let, eval_once

_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 * 2**20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one binary `record` per row.

    Each file must fit in a task's memory. Bytes between records are skipped. A truncated file, e.g.
    from an interrupted crawl, yields the available data, and an incomplete block is parsed as
    `truncated`. Any other gzip corruption raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_split_files, "record binary")


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each binary `record` into its WARC fields and embedded HTTP message.

    The columns are record_id, warc_type, target_uri, captured_at, profile, truncated, warc_etag,
    status, headers (name, value; order and duplicates preserved) and payload. Missing or malformed
    values are null, and each input row produces one output row. Other columns are ignored.
    """

    def get_field(name: str) -> Column:
        return get_header(col("fields"), name)

    record, block = col("record"), col("block")
    content_length = get_field("Content-Length").try_cast("long")
    content = _extract_body(
        record, col("warc_head"), least(content_length, F.length(record)).cast("int")
    )
    status = regexp_extract("http_head", r"^HTTP/[\d.]+ +(\d{3})\b", 1).try_cast("int")
    is_http = status.isNotNull()
    return (
        raw_records.select(record, eval_once(_extract_head(record)).alias("warc_head"))
        .withColumn("fields", eval_once(_fields(col("warc_head"))))
        .select("fields", eval_once(content).alias("block"))
        .withColumn("http_head", eval_once(_extract_head(block)))
        .select(
            get_field("WARC-Record-ID").alias("record_id"),
            lower(get_field("WARC-Type")).alias("warc_type"),
            get_field("WARC-Target-URI").alias("target_uri"),
            get_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
            get_field("WARC-Profile").alias("profile"),
            (
                get_field("WARC-Truncated").isNotNull()
                | (F.length(block) < content_length)
            ).alias("truncated"),
            get_field("WARC-Etag").alias("warc_etag"),
            status.alias("status"),
            when(is_http, _fields(col("http_head"))).alias("headers"),
            when(
                is_http, _extract_body(block, col("http_head"), F.length(block))
            ).alias("payload"),
        )
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, matching its name case-insensitively."""
    return get(
        F.filter(headers, lambda header: lower(header["name"]) == name.lower()), 0
    )["value"]


def _extract_head(message: Column) -> Column:
    return substring_index(message.cast("string"), _BLANK_LINE, 1)


def _extract_body(message: Column, head: Column, length: Column) -> Column:
    return substring(message, octet_length(head) + len(_BLANK_LINE) + 1, length)


def _fields(head: Column) -> Column:
    """Parse the (name, value) headers after the start line, unfolding continuation lines."""

    def parse_line(line: Column) -> Column:
        return let(
            split(line, ":", 2),
            lambda parts: struct(
                parts[0].alias("name"), btrim(parts[1], lit(" \t")).alias("value")
            ),
        )

    lines = split(regexp_replace(head, r"\r\n[ \t]+", " "), "\r\n")
    return transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_line
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (file.as_buffer() for batch in batches for file in batch["content"]):
        stream = io.BufferedReader(pa.BufferReader(content))
        is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
        for record in _iter_records(gzip.open(stream) if is_gzipped else stream):
            buffer.append(record)
            if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                yield pa.record_batch({"record": buffer})
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch({"record": buffer})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the raw WARC records in a stream.

    Blocks are read by Content-Length, so they may contain any bytes, including a nested archive.
    """
    while line := _read_line(stream):
        if not line.startswith(b"WARC/"):
            continue
        header_lines, content_length = [line], 0
        while (line := _read_line(stream)).strip():
            header_lines.append(line)
            name, _, value = line.partition(b":")
            if name.lower() == b"content-length" and value.strip().isdigit():
                content_length = int(value)
        yield b"".join([*header_lines, line, *_read_block(stream, content_length)])


def _read_line(stream: BinaryIO) -> bytes:
    """Read the next line, treating a truncated gzip stream as a normal EOF."""
    with suppress(EOFError):
        return stream.readline()
    return b""


def _read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read up to `length` bytes in chunks, since a corrupt header may declare any length."""
    with suppress(EOFError):
        while chunk := stream.read1(min(length, _BATCH_BYTES)):
            length -= len(chunk)
            yield chunk
