"""Lossless round-trip tests for the WARC archive. All pages are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from draftlens.llm import queries, warc
from draftlens.llm.definitions import ARCHIVED_PAGES_SQL
from draftlens.llm.tables import read_corpus
from tests.llm.corpus import run_duckdb_query, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, table, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nRefers-To-Page-ID: 1\r\n\r\n" + "é" * 50
)


@pytest.fixture
def pages(spark):
    bodies = [
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        None,
        "",
        FAKE_WARC_RECORD,
        FAKE_WARC_RECORD,
        generate_text(1, 200_000),
    ]
    rows = [{"page_id": 20 - n, "html": html} for n, html in enumerate(bodies)]
    rows += [rows[0], rows[1], {"html": FAKE_WARC_RECORD}, {"page_id": 1, "url": None}]
    rows += [{"page_id": 2, "url": "http://a.test/\r\nWARC-Type: revisit\r\n\r\n"}]
    return table(spark, PAGES_SCHEMA, rows, url="http://a.test/ü")


def make_warc_record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


@pytest.mark.parametrize("kept", ["true", "false"], ids=["odd", "empty"])
def test_edge_case_pages_match_sql_definition(spark, pages, tmp_path, kept):
    with_conflicting_columns(pages).filter(kept).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = run_duckdb_query(ARCHIVED_PAGES_SQL, pages=pages.filter(kept))
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_payloads_are_deduplicated_and_revisits_reference_their_response(
    spark, pages, tmp_path
):
    records = warc.build_page_records(pages)
    warc.write_archive(records, f"{tmp_path}/archive")
    restored = warc.read_archive(spark, f"{tmp_path}/archive")
    assert collect_sorted_tuples(restored, *records.columns) == collect_sorted_tuples(
        records
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 5
    field_names = ["WARC-Record-ID", "WARC-Refers-To", "WARC-Payload-Digest"]
    fields = collect_sorted_tuples(
        restored.select(*(warc.header_field("header", name) for name in field_names))
    )
    responses = {
        record_id: digest
        for record_id, refers_to, digest in fields
        if refers_to is None
    }
    revisits = [(refers_to, digest) for _, refers_to, digest in fields if refers_to]
    assert len(revisits) == 4 and set(revisits) <= set(responses.items())


def test_page_records_produce_well_formed_warc_files(spark, pages, tmp_path):
    records = warc.build_page_records(pages.coalesce(1))
    warc.write_warc_files(records, f"{tmp_path}/out")
    warc.write_archive(
        warc.read_warc_files(spark, f"{tmp_path}/out"), f"{tmp_path}/archive"
    )
    restored = warc.read_archive(spark, f"{tmp_path}/archive")
    assert collect_sorted_tuples(restored, *records.columns) == collect_sorted_tuples(
        records
    )
    written = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    rebuilt = [bytes(record) for (record,) in collect_sorted_tuples(restored, "record")]
    assert all(record in written for record in rebuilt) and sum(
        map(len, rebuilt)
    ) == len(written)
    for header, payload in collect_sorted_tuples(records, "header", "payload"):
        _, http_header, rest = bytes(header).split(b"\r\n\r\n")
        assert http_header.startswith(b"HTTP/1.1 200 OK\r\n") and not rest
        assert http_header.endswith(b"\r\nContent-Length: %d" % len(payload))


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    payload = bytes(range(256)) + b"\r\n\r\n"
    content_type = b"Content-Type: application/http"
    originals = [
        make_warc_record(b"WARC-Type: warcinfo\r\nX-Odd:\t\xff ", b"software: none"),
        make_warc_record(content_type, b"HTTP/1.0 200 OK\r\n\r\n" + payload),
        make_warc_record(content_type, b"HTTP/1.1 404 Gone\r\nA: b\r\n\r\n" + payload),
        make_warc_record(content_type, b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(originals[:2]))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, originals[2:])))
    warc.write_archive(
        warc.read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    restored = warc.read_archive(spark, f"{tmp_path}/archive")
    assert [record for record, in collect_sorted_tuples(restored, "record")] == sorted(
        originals
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    warc.write_warc_files(restored, f"{tmp_path}/out")
    reloaded = warc.read_warc_files(spark, f"{tmp_path}/out")
    assert collect_sorted_tuples(reloaded) == collect_sorted_tuples(
        restored.drop("record")
    )


def test_external_revisits_are_resolved_by_verified_digests(spark, tmp_path):
    def make_revisit_record(digest):
        return make_warc_record(
            b"WARC-Type: revisit\r\nWARC-Payload-Digest: " + digest, b""
        )

    encoded_digests = [
        b"%s:%s" % (label, encode(hashlib.new(algorithm, b"content").digest()))
        for algorithm, label in (
            ("sha1", b"sha1"),
            ("sha256", b"SHA-256"),
            ("md5", b"md5"),
        )
        for encode in (base64.b32encode, base64.b16encode)
    ]
    # This digest deliberately does not match the payload of the record that declares it.
    mismatched_digest = b"sha1:" + b"A" * 32
    expected = {
        make_warc_record(b"WARC-Type: resource", b"content"): b"content",
        make_warc_record(
            b"WARC-Type: resource\r\nWARC-Payload-Digest: " + mismatched_digest,
            b"other",
        ): b"other",
        make_revisit_record(mismatched_digest): None,
        make_revisit_record(b"?"): None,
    } | dict.fromkeys(map(make_revisit_record, encoded_digests), b"content")
    (tmp_path / "in.warc").write_bytes(b"".join(expected))
    warc.write_archive(
        warc.read_warc_files(spark, f"{tmp_path}/in.warc"), f"{tmp_path}/archive"
    )
    restored = collect_sorted_tuples(
        warc.read_archive(spark, f"{tmp_path}/archive"), "record", "payload"
    )
    assert dict(restored) == expected


def test_edge_case_pages_match_python_reference(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    rows = [(row.page_id, (row.html or "").encode()) for row in pages.collect()]
    expected = Counter()
    for page_id, payload in rows:
        first_id = min(
            other_id
            for other_id, body in rows
            if body == payload and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id != first_id
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        expected[
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        ] += 1
    assert (
        Counter(collect_sorted_tuples(queries.archived_pages(spark, str(tmp_path))))
        == expected
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"WARC-Type: resource", b"abcdef")[:-6]
    )
    with pytest.raises(Exception, match="does not end at its stated length"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_corrupt_payload_raises(spark, tmp_path):
    # The digest deliberately does not match the payload.
    tables = {
        "headers": {
            "header": [b"WARC/1.1\r\n\r\n"],
            "digest": [bytes(32)],
            "embedded": [True],
        },
        "payloads": {"digest": [bytes(32)], "payload": [b"altered"]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    with pytest.raises(Exception, match="Payload missing or damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_query_matches_sql_definition(spark, corpus_dir):
    expected = run_duckdb_query(
        ARCHIVED_PAGES_SQL, pages=read_corpus(spark, corpus_dir, "pages")
    )
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)
