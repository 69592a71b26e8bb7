"""Read and write WARC 1.1 files (ISO 28500), compressing each record as a separate gzip member."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    md5,
    min_by,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.shared_files import new_file, open_file
from tillbook.operators.joins import aggregate_for_join, prepare_lookup
from tillbook.sources.arrow_paths import arrow_reaches
from tillbook.sources.folder import Folder
from tillbook.workspace import materialize

# The field in a capture's metadata record that stores the page id.
PAGE_ID_FIELD = "page-id"

RECORD_SCHEMA = """
    record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string,
    date string, http_head string, fields array<struct<name: string, value: string>>,
    payload binary, payload_bytes long, payload_digest string, archive string, error string"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 1 << 23


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 26,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows as WARC files and return each ``archive`` path and ``size``.

    ``folder`` must be new or empty. Each page produces a request, a response and a metadata record. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id stores the payload, and the others
    refer to it through revisit records. Each task writes its own files of about ``archive_bytes`` and rewrites
    them on retry.

    Null html becomes an empty payload, and long payloads are not truncated. A missing URL becomes ``about:blank``,
    and null ids sort last. Record ids are derived from the row, so duplicate rows produce duplicate records of the
    same capture. Other columns are ignored, and empty input writes no files.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.names("*"):
        raise FileExistsError(f"{output_dir.path} is not empty")
    output_dir.make_folder()
    prefix = f"{output_dir.path}/part"
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            _build_page_records(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_capture in enumerate(captures):
            path = f"{prefix}-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            with new_file(path) as archive:
                size = archive.write(_build_warcinfo_record(path, date))
                for capture in chain([first_capture], captures):
                    size += archive.write(capture)
                    if size >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [path], "size": [size]})

    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    rows = rows.withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    revisits = _find_duplicate_payloads(
        rows.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    return materialize(
        rows.join(prepare_lookup(revisits), "capture", "left").mapInArrow(
            write_partition, "archive string, size long"
        )
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files in a folder into one ``RECORD_SCHEMA`` row per record.

    HTTP messages are split into ``http_head`` and an undecoded ``payload``; ``payload_digest`` is the SHA-256 of
    the payload as read. Tasks stream files record by record, so there is no file size limit. On filesystems that
    Arrow cannot access, Spark loads each file into memory instead, which limits files to 2 GB.

    A corrupt file yields the records before the corruption, followed by a row with only ``archive`` and ``error``.
    Storage errors are not treated as corruption: they fail the task so that Spark retries it.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(map(_iter_file_records, batches)):
            buffer.append(record)
            buffered_bytes += record.get("payload_bytes", 0) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    input_dir = Folder(spark, folder)
    content = (
        lit(None).cast("binary") if arrow_reaches(input_dir.path) else col("content")
    )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return (
        reader.load(input_dir.pattern(""))
        .select("path", content.alias("content"))
        .mapInArrow(parse_partition, schema)
    )


def _find_duplicate_payloads(pages: DataFrame) -> DataFrame:
    """Map each ``capture`` with a duplicate payload to its ``original``.

    Keying by capture rather than digest prevents a common payload from becoming a hot key in the downstream join.
    """
    index = materialize(pages)
    first_capture = min_by(
        struct("capture", "url"), struct(isnull("page_id"), "page_id", "capture")
    )
    originals = aggregate_for_join(
        index, ["digest"], first_capture.alias("original"), count("*").alias("pages")
    )
    duplicates = index.join(originals.where("pages > 1"), "digest").where(
        "capture <> original.capture"
    )
    return duplicates.select("capture", "original").distinct()


def _build_page_records(page: dict, date: str) -> bytes:
    """Serialize a page's three records. The request and metadata link to the response via ``WARC-Concurrent-To``."""
    uri = _encode_uri(page["url"])
    original = page["original"]
    response_id = _make_record_id(page["capture"], "response")
    host, path = re.match(
        r"(?:[^:/?#]+://(?:[^@/?#]*@)?([^/?#]*))?([^#]*)", uri
    ).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    response = (
        b"HTTP/1.1 200 OK\r\n"
        + _encode_fields(http_fields)
        + b"\r\n"
        + (b"" if original else page["payload"])
    )
    metadata = (
        b""
        if page["page_id"] is None
        else _encode_fields({PAGE_ID_FIELD: page["page_id"]})
    )

    response_fields = {
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if original:
        response_fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["capture"], "response"),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }

    def build_companion_record(kind: str, content_type: str, block: bytes) -> bytes:
        link_fields = {"WARC-Target-URI": uri, "WARC-Concurrent-To": response_id}
        return _build_record(
            kind,
            _make_record_id(page["capture"], kind),
            date,
            link_fields,
            content_type,
            block,
        )

    kind = "revisit" if original else "response"
    return (
        build_companion_record("request", "application/http; msgtype=request", request)
        + _build_record(
            kind,
            response_id,
            date,
            response_fields,
            "application/http; msgtype=response",
            response,
        )
        + build_companion_record("metadata", "application/warc-fields", metadata)
    )


def _build_warcinfo_record(path: str, date: str) -> bytes:
    block = _encode_fields({"software": "tillbook", "format": "WARC File Format 1.1"})
    fields = {"WARC-Filename": path.rpartition("/")[2]}
    return _build_record(
        "warcinfo",
        _make_record_id(path, "warcinfo"),
        date,
        fields,
        "application/warc-fields",
        block,
    )


def _build_record(
    kind: str,
    record_id: str,
    date: str,
    extra_fields: Mapping[str, str],
    content_type: str,
    block: bytes,
) -> bytes:
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **extra_fields,
    }
    header = _encode_fields(
        {**fields, "Content-Type": content_type, "Content-Length": len(block)}
    )
    return zlib.compress(
        b"WARC/1.1\r\n" + header + b"\r\n" + block + b"\r\n\r\n",
        level=4,
        wbits=16 + zlib.MAX_WBITS,
    )


def _encode_fields(fields: Mapping[str, object]) -> bytes:
    return "".join([f"{name}: {value}\r\n" for name, value in fields.items()]).encode()


def _make_record_id(key: str, kind: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}#{kind}').urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode characters that are invalid in a URI to prevent header injection."""
    return quote(url, safe="%:/?#[]@!$&'()*+,;=") if url else "about:blank"


def _iter_file_records(files: pa.RecordBatch) -> Iterator[dict]:
    """Yield each file's records, reading from ``content`` if it is non-null and opening ``path`` otherwise."""
    for path, content in zip(files["path"].to_pylist(), files["content"]):
        source = (
            pa.BufferReader(content.as_buffer())
            if content.is_valid
            else open_file(path)
        )
        with io.BufferedReader(source, _BATCH_BYTES) as stream:
            yield from _iter_stream_records(stream, path)


def _iter_stream_records(stream: io.BufferedReader, archive: str) -> Iterator[dict]:
    reader = (
        io.BufferedReader(gzip.GzipFile(fileobj=stream))
        if stream.peek().startswith(_GZIP_MAGIC)
        else stream
    )
    try:
        for line in reader:
            if line.startswith(b"WARC/"):
                yield _read_record(reader) | {"archive": archive}
            elif line.strip():
                raise ValueError(f"no record starts at {line[:40]!r}")
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"archive": archive, "error": str(error)}


def _read_record(reader: BinaryIO) -> dict:
    """Parse one record. The reader must be positioned just after the WARC version line."""
    lines = []
    while (line := reader.readline()).strip():
        lines.append(line)
    fields = _parse_fields(b"".join(lines))
    header = dict(fields)
    length = int(header.get("content-length", -1))
    if length < 0 or "warc-record-id" not in header or "warc-type" not in header:
        raise ValueError("a record lacks its length, id or type")
    block = _read_exactly(reader, length)

    content_type = header.get("content-type", "").lower()
    http_head = None
    if content_type.startswith("application/http"):
        head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_head = head.decode("latin-1")
        block = b"".join(body)
    return {
        "record_id": header["warc-record-id"],
        "record_type": header["warc-type"],
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "http_head": http_head,
        "fields": (
            _parse_fields(block)
            if content_type.startswith("application/warc-fields")
            else None
        ),
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": hashlib.sha256(block).hexdigest(),
    }


def _read_exactly(reader: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length:
        chunks.append(reader.read(min(length, _BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("a record is cut short")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _parse_fields(data: bytes) -> list[tuple[str, str]]:
    """Parse fields into (lowercase name, value) pairs. A line starting with whitespace continues the previous field."""
    fields = []
    for line in data.decode(errors="replace").split("\n"):
        if fields and line.startswith((" ", "\t")):
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}".strip()))
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.lower(), value.strip()))
    return fields
