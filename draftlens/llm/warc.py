"""A content-addressed web archive with deduplicated payloads and verbatim WARC headers.

A records DataFrame has three columns. ``header`` holds all bytes before the payload: the WARC
fields and any HTTP headers. ``payload`` is the record's content. ``embedded`` indicates whether the
record stores that content inline, which a revisit does not. A revisit's payload is null if the
referenced record is unavailable.
"""

from __future__ import annotations

import gzip
import io
import re
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.batches import SLICE_BYTES
from draftlens.workspace import releasing_shuffles, stored

_HEADERS_SCHEMA = "header binary, digest binary, embedded boolean"
_PAYLOADS_SCHEMA = "digest binary, payload binary"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The RFC 4648 Base32 alphabet and the corresponding radix-32 digits.
_BASE32 = string.ascii_uppercase + "234567", string.digits + string.ascii_uppercase[:22]


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, captured_at: datetime | None = None
) -> DataFrame:
    """Build one WARC 1.1 record per row of ``page_id``, ``url`` and ``html``.

    Among identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` becomes the
    response and the rest become revisits. All rows with that id are responses, and null ids sort
    last. Null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and line
    breaks in URLs are percent-encoded. ``captured_at`` defaults to the current time. Each page must
    fit in one task's memory. Other columns are ignored, and empty input returns no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    df = df.withColumns({"digest": _digest("payload"), "size": F.length("payload")})
    duplicate_digests = (
        df.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original")
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    uri = F.coalesce("url", F.lit("about:blank"))
    http_header = _header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.regexp_replace(
            F.regexp_replace(uri, "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return df.join(stored(duplicate_digests), "digest", "left").select(
        F.concat(_header_block("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("header"),
        "payload",
        (~is_revisit).alias("embedded"),
    )


def write_archive(records: DataFrame, path: str) -> None:
    """Write records to the new directory ``path`` as ``payloads`` and ``headers`` tables.

    Payloads are deduplicated by content, and their SHA-256 is always computed rather than read from
    a header. Headers are written last, so their presence marks a complete archive. ``records`` is
    evaluated twice and must be deterministic.
    """
    payloads = records.select("payload").dropna().distinct()
    payloads = payloads.select(_digest("payload").alias("digest"), "payload")
    headers = records.select("header", _digest("payload").alias("digest"), "embedded")
    with releasing_shuffles(records.sparkSession):
        payloads.write.parquet(f"{path}/payloads", compression="zstd")
        headers.write.parquet(f"{path}/headers", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive, adding a ``record`` column with each record's exact original bytes.

    Revisits include the referenced payload. Evaluating a payload that is missing or does not match
    its digest fails the job. An empty archive returns no rows.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    valid_payloads = payloads.filter(_digest("payload") == F.col("digest"))
    error_msg = F.concat(
        F.lit("Payload missing or damaged: sha256:"), F.lower(F.hex("digest"))
    )
    payload = F.when(
        F.col("digest").isNotNull(), F.coalesce("payload", F.raise_error(error_msg))
    )
    records = headers.join(valid_payloads, "digest", "left").select(
        "header", payload.alias("payload"), "embedded"
    )
    return records.withColumn(
        "record", F.concat(_unterminated_record(), F.lit(_BLANK_LINE))
    )


def header_field(column: str, name: str) -> Column:
    """Extract a WARC field from a record or header column, or null. HTTP headers are ignored."""
    fields = F.substring_index(F.col(column).cast("string"), _BLANK_LINE.decode(), 1)
    pattern = rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all(fields, F.lit(pattern)), 0)


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to the new directory ``path`` as standard WARC files, one per partition."""
    lines = records.select(_unterminated_record().cast("string"))
    lines.write.text(path, compression=compression, lineSep=_BLANK_LINE.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files. A malformed or truncated record fails the job.

    Each task holds one raw file in memory and decompresses it one record at a time. Revisits are
    matched to payloads across all files by ``WARC-Payload-Digest``: SHA-256, SHA-1 or MD5, in
    hexadecimal or Base32. Digests are computed from the payload bytes, and a digest shared by
    different payloads is left unresolved.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (cell.as_py() for batch in batches for cell in batch["content"]):
            stream = io.BytesIO(content)
            rows, buffered_bytes = [], 0
            for header, payload in _parse_records(
                gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
            ):
                rows.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    parsed = stored(files.mapInArrow(parse_files, "header binary, payload binary"))
    is_revisit = F.lower(header_field("header", "WARC-Type")).eqNullSafe("revisit")
    records = parsed.withColumn("embedded", ~is_revisit | (F.length("payload") > 0))
    embedded_records = records.filter("embedded")
    return embedded_records.union(
        _resolve_revisit_payloads(records.filter("NOT embedded"), embedded_records)
    )


def _resolve_revisit_payloads(
    revisits: DataFrame, embedded_records: DataFrame
) -> DataFrame:
    references = revisits.select(
        "header", "embedded", _declared_digest().alias("claim")
    )
    digests = {
        "sha256": F.sha2("payload", 256),
        "sha1": F.sha1("payload"),
        "md5": F.md5("payload"),
    }
    digest_keys = F.array(
        *(F.concat(F.lit(f"{name}:"), value) for name, value in digests.items())
    )
    candidates = embedded_records.select(
        "payload", F.explode(digest_keys).alias("claim")
    )
    referenced_digests = stored(references.select("claim").distinct())
    matches = stored(
        candidates.join(referenced_digests, "claim", "left_semi").distinct()
    )
    ambiguous = matches.groupBy("claim").count().filter("count > 1")
    resolved = stored(
        matches.join(ambiguous, "claim", "left_anti"),
        replacing=[referenced_digests, matches],
    )
    return references.join(resolved, "claim", "left").select(
        "header", "payload", "embedded"
    )


def _declared_digest() -> Column:
    """Return the header's payload digest, normalized to lowercase ``algorithm:hexadecimal``."""
    field = F.trim(header_field("header", "WARC-Payload-Digest"))
    algorithm = F.replace(F.substring_index(field, ":", 1), F.lit("-"))
    value = F.upper(F.btrim(F.substring_index(field, ":", -1), F.lit("=")))
    hex_length = F.when(F.lower(algorithm) == "md5", 32).when(
        F.lower(algorithm) == "sha1", 40
    )
    hex_length = hex_length.otherwise(64)
    # Eight Base32 characters convert to ten hexadecimal digits.
    groups = F.regexp_extract_all(
        F.translate(value, *_BASE32), F.lit("[0-9A-V]{1,8}"), 0
    )
    digits = F.transform(
        groups, lambda x: F.lpad(F.conv(F.rpad(x, 8, "0"), 32, 16), 10, "0")
    )
    decoded = F.left(F.array_join(digits, ""), hex_length)
    hex_digest = F.when(F.length(value) == hex_length, value).otherwise(decoded)
    return F.lower(F.concat(algorithm, F.lit(":"), hex_digest))


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(_BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"A WARC record does not end at its stated length: {header[:200]!r}"
            )
        if re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
            http_header, separator, block = block.partition(_BLANK_LINE)
            header += http_header + separator
        yield header, block


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(column, 256))


def _unterminated_record() -> Column:
    return F.when(F.col("embedded"), F.concat("header", "payload")).otherwise(
        F.col("header")
    )


def _header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block from the first line, the non-null fields and a trailing blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id: str) -> Column:
    """Derive a name-based UUID from the page id and digest so revisits can reference responses."""
    name_hash = F.md5(F.concat_ws(":", F.col(page_id).cast("string"), F.hex("digest")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
