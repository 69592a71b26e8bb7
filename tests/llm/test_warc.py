"""Test WARC round trips and the grouping of records into captures. All pages are synthetic."""

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.conditions import setting
from tests.llm.corpus import with_conflicting_columns
from tests.rows import values
from tillbook.llm import queries, warc_files
from tillbook.llm.warc_captures import assemble_captures, with_originals
from tillbook.llm.warc_files import read_records, write_archives
from tillbook.operators.joins import BROADCAST_LIMIT_SETTING

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def collect_capture_record_ids(captures) -> list[tuple]:
    return values(
        captures,
        "capture_id",
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path, broadcast_limit):
    fake_headers = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n" * 3
    )
    payloads = [None, "", "x" * 99, "é" * 50, fake_headers, "😀" * 2_500_000]
    urls = [None, "", "http://a.example/é ?q\r\nWARC-Type: request", "http://[broken"]
    pages = [(10 - n, urls[n % 4], payloads[n % 6]) for n in range(18)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "payload digest capture original"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    expected = []
    for page_id, _, html in reversed(pages):
        payload = (html or "").encode()
        first_id = min(other_id for other_id, _, body in pages if body == html)
        type_and_original = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_original,
                1,
            )
        )
    with setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        assert (
            values(queries.archived_pages(spark, str(tmp_path)).drop("target_uri"), "*")
            == expected
        )


def test_files_roll_over_and_every_record_is_a_gzip_member(spark, tmp_path):
    pages = [
        (n, f"http://a.example/{n}", f"<p>{n % 20}</p>" * 30) for n in [*range(40), 7]
    ]
    output_dir = f"{tmp_path}/odd [name] 50%"
    pages_df = spark.createDataFrame(
        [*pages, (None, None, "x")], PAGES_SCHEMA
    ).coalesce(1)
    archives = write_archives(pages_df, output_dir, NOON, archive_bytes=9000).collect()
    assert len(archives) > 3
    for archive, size in archives:
        data, records = Path(archive.removeprefix("file:")).read_bytes(), []
        assert len(data) == size
        while data:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            records.append(decompressor.decompress(data))
            data = decompressor.unused_data
        assert b"WARC-Type: warcinfo" in records[0] and len(records) % 3 == 1
        assert all(
            record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            for record in records
        )

    captures = with_originals(assemble_captures(read_records(spark, output_dir)))
    result_df = captures.selectExpr(
        "response.target_uri", "string(coalesce(original.response, response).payload)"
    )
    assert values(result_df, "*") == sorted(
        {("about:blank", "x"), *(page[1:] for page in pages)}
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir, NOON)


@pytest.mark.parametrize("reachable", [True, False], ids=["streamed", "handed_over"])
def test_reads_third_party_archives_and_reports_corrupt_files(
    spark, tmp_path, monkeypatch, reachable
):
    monkeypatch.setattr(warc_files, "arrow_reaches", lambda folder: reachable)
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:a>\r\nWARC-Concurrent-To: <urn:b>\r\n"
        b"WARC-Concurrent-To: <urn:c>\r\nContent-Length: 3\r\n\r\n\xff\x00\n\r\n\r\n"
    )
    # Intentionally corrupted test files.
    corrupt = {
        "cut.warc": record + record[:-6],
        "noise.warc": b"hello",
        "torn.warc.gz": gzip.compress(record)[:30],
    }
    files = {
        "plain.warc": record,
        "solid.warc.gz": gzip.compress(record * 2),
        "empty.warc": b"",
        "notes.txt": b"x",
    }
    for name, data in (files | corrupt).items():
        (tmp_path / name).write_bytes(data)
    records = read_records(spark, str(tmp_path))
    valid_records = values(
        records.filter("error IS NULL"), "record_id", "concurrent_to", "payload"
    )
    assert valid_records == [("<urn:a>", ["<urn:b>", "<urn:c>"], b"\xff\x00\n")] * 4
    assert [
        Path(name).name
        for (name,) in values(records.filter("error IS NOT NULL"), "archive")
    ] == list(corrupt)


def test_reads_files_larger_than_binary_file_max_length(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, None, f"<p>{n}</p>") for n in range(50)], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages, f"{tmp_path}/crawl", NOON)
    with setting(spark, "spark.sql.sources.binaryFile.maxLength", "100"):
        assert (
            read_records(spark, f"{tmp_path}/crawl")
            .filter("record_type = 'response'")
            .count()
            == 50
        )


def test_storage_errors_are_not_treated_as_file_corruption():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            if self.tell():
                raise ConnectionResetError
            return super().readinto(buffer)

    with pytest.raises(ConnectionResetError):
        list(
            warc_files._iter_stream_records(
                io.BufferedReader(FailingStream(b"WARC/1.1\r\n")), "a.warc"
            )
        )


def test_resolves_links_in_both_directions_and_via_an_intermediate_record(spark):
    rows = [
        ("a", "response", []),
        ("a1", "request", ["a"]),
        ("a2", "metadata", ["a"]),
        ("a3", "metadata", ["a1"]),
    ]
    rows += [
        ("b", "revisit", ["b1"]),
        ("b1", "request", None),
        ("b2", "metadata", ["b", "c"]),
        ("c", "resource", []),
    ]
    rows += [("d1", "request", ["d"]), ("d2", "metadata", ["d"]), ("e1", "request", [])]
    rows += [
        ("f", "warcinfo", []),
        (None, "response", ["a"]),
        ("g", None, None),
        *rows[:3],
    ]
    captures = assemble_captures(
        with_conflicting_columns(
            spark.createDataFrame(rows, RECORDS_SCHEMA),
            "capture_id record part other key",
        )
    )
    assert collect_capture_record_ids(captures) == [
        ("a", "a", ["a1"], ["a2", "a3"]),
        ("b", "b", ["b1"], ["b2"]),
        ("c", "c", [], []),
        ("d", None, ["d1"], ["d2"]),
        ("e1", None, ["e1"], []),
    ]


def test_large_capture_is_split_across_rows(spark):
    rows = [
        ("a", "response", []),
        *((f"m{n:03d}", "metadata", ["a"]) for n in range(300)),
    ]
    parts = collect_capture_record_ids(
        assemble_captures(spark.createDataFrame(rows, RECORDS_SCHEMA), row_records=50)
    )
    assert len(parts) == 6 and [part[1] for part in parts].count("a") == 1
    assert sorted(record for part in parts for record in part[3]) == [
        row[0] for row in rows[1:]
    ]


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
