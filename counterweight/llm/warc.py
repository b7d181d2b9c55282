"""Read and write WARC 1.1 web archives compressed with a Zstandard dictionary (``.warc.zst``).

Each file starts with a skippable frame containing the dictionary. Each record is a separate frame,
which allows random access by offset. Identical payloads are deduplicated using revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha1, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterweight.llm import shared_files
from counterweight.llm.arrays import BATCH_BYTES, ROW_BYTES, iter_rows
from counterweight.llm.frames import LookupTable, bounded_sample, sanitize_text
from counterweight.sources.files import qualify_path

# Magic number of the skippable frame that stores the dictionary in a .warc.zst file.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
RECORD_SCHEMA = """
    page_id long, url string, record_type string, record_id string, refers_to long,
    payload_bytes long, payload_digest string, payload binary, file string, offset long
"""


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 1_000,
    captured_at: datetime | None = None,
    sample_pages: int = 1_000,
    short_bytes: int = 64 << 10,
    dictionary_bytes: int = 110 << 10,
    file_bytes: int = 256 << 20,
    level: int = 3,
) -> None:
    """Write one record per row to a new or empty ``folder``, dated ``captured_at`` (default: now).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    integer id is written as a response, and the rest as revisit records that refer to it. Rows tied
    for that id are all responses, as are duplicates whose ids are all null. A null page becomes an
    empty payload, and large pages are never split. A null or empty URL is written as
    ``about:blank``, and other URLs are percent-encoded as needed for the header. Empty input
    produces no WARC files, and other columns are ignored.

    The dictionary is trained on at most ``sample_pages`` complete records whose URL and payload
    total at most ``short_bytes``, and is omitted if there are none. Both limits affect only the
    output size. Pages are shuffled only if many distinct payloads have duplicates.
    """
    spark = pages.sparkSession
    uri = shared_files.resolve_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col(id_col).cast("long").alias("id"),
        sanitize_text(url_col).alias("url"),
        coalesce(col(html_col).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha1("payload"))

    is_short = octet_length("url") + octet_length("payload") <= short_bytes
    short_capture = when(is_short, F.struct(*captures.columns))
    sample = bounded_sample(captures, "id", short_capture, sample_pages).collect()
    training_records = [_build_capture_record(date, *row.value, None) for row in sample]
    dictionary = shared_files.train_dictionary(training_records, dictionary_bytes)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = shared_files.make_compressor(dictionary, level).compress
        frames = (
            compress(_build_capture_record(date, *row)) for row in iter_rows(batches)
        )
        for file_index, first_frame in enumerate(frames):
            name = shared_files.task_file_name("pages", file_index) + ".warc.zst"
            with shared_files.published(f"{uri}/{name}") as stream:
                if dictionary:
                    stream.write(
                        DICTIONARY_MAGIC
                        + struct.pack("<I", len(dictionary))
                        + dictionary
                    )
                bytes_written = stream.write(
                    compress(_build_warcinfo_record(date, name))
                )
                for frame in chain([first_frame], frames):
                    bytes_written += stream.write(frame)
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch({"name": [name]})

    originals = (
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(F.struct("id", "url")).alias("original"), count("*").alias("n"))
        .where("n > 1")
    )
    records = LookupTable(originals, ["digest"]).onto(captures, ["id", "url"], "left")
    files = records.select(*captures.columns, "original").mapInArrow(
        write_files, "name string"
    )
    shared_files.write_manifest(
        spark, folder, {"files": sorted(f.name for f in files.collect())}
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records written by :func:`write_warc` as ``RECORD_SCHEMA``.

    A revisit has a null ``payload``, the size and SHA-1 of the original payload, and the original
    page id in ``refers_to``. The read fails if a payload does not match its digest.
    """
    uri = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(name: str) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for offset, record in _records(f"{uri}/{name}"):
            if row := _parse_record(record):
                rows.append(row | {"file": name, "offset": offset})
                buffered_bytes += len(record) + ROW_BYTES
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = shared_files.read_manifest(spark, folder)["files"]
    return shared_files.scan_files(spark, files, read_file, RECORD_SCHEMA)


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def _record_id(*key_parts: object) -> str:
    """Return a deterministic id, so revisits can reference responses without task coordination."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str) -> str:
    return quote(url, URI_SAFE_CHARS) or "about:blank"


def _build_warcinfo_record(date: str, name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Date": date,
        "WARC-Record-ID": _record_id(date, name),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: counterweight\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": page_id,
    }
    http_header = HTTP_HEADER_TEMPLATE % len(payload)
    if original is None or original["id"] == page_id:
        return _build_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _record_id(date, original["id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["id"],
    }
    return _build_record(fields | revisit_fields, http_header)


def _records(uri: str) -> Iterator[tuple[int, bytes]]:
    """Stream a file, yielding the byte offset and decompressed content of each frame."""
    with io.BufferedReader(shared_files.open_input_file(uri), 1 << 20) as stream:
        pending, dictionary = stream.read(8), b""
        if pending.startswith(DICTIONARY_MAGIC):
            pending, dictionary = b"", stream.read(
                int.from_bytes(pending[4:], "little")
            )
        decompressor = shared_files.make_decompressor(dictionary)
        while pending := pending or stream.read(io.DEFAULT_BUFFER_SIZE):
            offset, frame = stream.tell() - len(pending), decompressor.decompressobj()
            parts = [frame.decompress(pending)]
            while not frame.eof:
                if not (chunk := stream.read(io.DEFAULT_BUFFER_SIZE)):
                    raise zstandard.ZstdError(
                        f"{uri} ends within the record at {offset}"
                    )
                parts.append(frame.decompress(chunk))
            pending = frame.unused_data
            yield offset, b"".join(parts)


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record into a row. Return None for other record types."""
    header, _, body = record.partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        BLANK_LINE
    )
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload_bytes": (
            len(payload) if is_response else int(http_header.rpartition(b" ")[2])
        ),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }
