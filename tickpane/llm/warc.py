"""Derive a metadata record (WAT) and a plain-text conversion record (WET) from each response in a web archive.

Archives are DataFrames with one complete WARC record per row in the binary column ``record``. There is no shuffle,
and derived record IDs are computed from the source record ID, so a retried task writes identical bytes.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickpane.llm.batches import MEGABYTE, with_batch_columns, columns_except
from tickpane.llm.html_text import Page, parse_html
from tickpane.llm.warc_format import (
    RECORD_TERMINATOR,
    MalformedRecord,
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
    decode_response_body,
    split_records,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")
DERIVED_RECORD_SCHEMA = (
    "warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string, warc_date string, "
    "source_payload_digest string, source_intact boolean, problem string, record binary"
)
_GZIP_MAGIC = b"\x1f\x8b"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the uncompressed or gzip archives at ``path`` into ``file`` and ``record`` columns, one row per record.

    A task loads each raw file into memory, so files must be under 2 GB, and decompresses it a few records at a time.
    If the gzip stream is corrupt, the file's output ends with one empty record.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, content in (row for batch in batches for row in zip(*batch.columns)):
            for records in _batch_records(_read_records(content.as_buffer())):
                yield pa.record_batch(
                    {"file": pa.repeat(file, len(records)), "record": records}
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, record binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the non-null ``record`` values as gzip archives, one per task, to the new directory ``path``."""
    record = F.col("record")
    # The text writer passes bytes through unchanged and adds the record terminator back as the line separator.
    unterminated = F.substring(
        record, 1, F.length(record) - len(RECORD_TERMINATOR)
    ).cast("string")
    records.filter(record.isNotNull()).select(unterminated).write.text(
        path, "gzip", lineSep=RECORD_TERMINATOR.decode()
    )


def derive_records(archive: DataFrame) -> DataFrame:
    """Replace each response with derived records in ``DERIVED_RECORD_SCHEMA``, keeping the other input columns.

    Every response produces a ``metadata`` record: JSON with all WARC and HTTP headers, declared and computed digests,
    and the page's title, meta tags and links. HTML and plain text, even if empty, also produce a ``conversion`` record.
    Both carry the response's ID, URI and date, and reference each other in ``concurrent_to``. ``source_intact`` is
    false if a declared digest does not match, and null if none was declared.

    Other record types are dropped, and duplicate rows are not removed. A null or malformed record produces one row
    with only ``problem`` set. If only the HTTP content is malformed, ``problem`` is set on the metadata row.
    """

    def derive_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [list(map(_build_derived_records, records.to_pylist()))]
            for records in batches
        )

    nested = with_batch_columns(
        archive,
        F.col("record"),
        f"record array<struct<{DERIVED_RECORD_SCHEMA}>>",
        derive_batches,
        2 * MEGABYTE,
    )
    return nested.select(
        *columns_except(nested, StructType.fromDDL(DERIVED_RECORD_SCHEMA).names),
        F.inline("record"),
    )


def _build_derived_records(content: bytes | None) -> list[dict]:
    try:
        source = parse_record(content or b"")
    except MalformedRecord as error:
        return [{"problem": str(error)}]
    if source.header("WARC-Type") != "response":
        return []
    source_id = source.header("WARC-Record-ID")
    if not source_id:
        return [{"problem": "no record id"}]

    response, page, parse_error = _read_response(source.body)
    payload = response.body if response else source.body
    declared_digest = source.header("WARC-Payload-Digest")
    digest_checks = {
        digest_matches(source.header("WARC-Block-Digest"), source.body),
        digest_matches(declared_digest, payload),
    }
    common_fields = {
        "refers_to": source_id,
        "target_uri": source.header("WARC-Target-URI"),
        "warc_date": source.header("WARC-Date"),
        "source_payload_digest": declared_digest or digest(payload),
        "source_intact": (
            None if digest_checks == {None} else False not in digest_checks
        ),
        "problem": parse_error,
    }
    metadata_id = _derive_record_id(source_id, "metadata")
    conversion_id = _derive_record_id(source_id, "conversion") if page else None
    envelope = json.dumps(
        _build_wat_envelope(source, response, page), ensure_ascii=False
    )
    rows = [
        _build_record_row(
            common_fields,
            "metadata",
            metadata_id,
            conversion_id,
            "application/json",
            envelope,
        )
    ]
    if page:
        rows.append(
            _build_record_row(
                common_fields,
                "conversion",
                conversion_id,
                metadata_id,
                "text/plain; charset=utf-8",
                page.text,
            )
        )
    return rows


def _read_response(block: bytes) -> tuple[Message | None, Page | None, str | None]:
    """Return the parsed HTTP response, its page if the content is HTML or plain text, and any parse error."""
    response = None
    try:
        response = Message.parse(block, "HTTP")
        media_type = (
            (response.header("Content-Type") or HTML_TYPES[0])
            .partition(";")[0]
            .strip()
            .lower()
        )
        if media_type in HTML_TYPES:
            return response, parse_html(decode_response_body(response)), None
        return (
            response,
            (
                Page(decode_response_body(response))
                if media_type == "text/plain"
                else None
            ),
            None,
        )
    except MalformedRecord as error:
        return response, None, str(error)


def _build_wat_envelope(
    source: Message, response: Message | None, page: Page | None
) -> dict:
    """Build the metadata envelope for a response, using WAT field names."""
    payload_metadata: dict = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest": digest(source.body),
    }
    if response:
        payload_metadata["HTTP-Response-Metadata"] = response_metadata = {
            "Response-Message": dict(
                zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
            ),
            "Headers": _headers_to_dict(response.headers),
            "Entity-Length": len(response.body),
            "Entity-Digest": digest(response.body),
        }
        if page:
            response_metadata["HTML-Metadata"] = {
                "Head": {"Title": page.title, "Metas": page.metas},
                "Links": page.links,
            }
    headers = _headers_to_dict(source.headers)
    return {
        "Envelope": {
            "Format": source.first_line,
            "WARC-Header-Metadata": headers,
            "Payload-Metadata": payload_metadata,
        }
    }


def _headers_to_dict(headers: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Convert headers to a JSON-compatible dict. Repeated header names map to a list of values."""
    grouped: dict[str, list[str]] = {}
    for name, value in headers:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }


def _build_record_row(
    common_fields: dict,
    warc_type: str,
    record_id: str,
    concurrent_id: str | None,
    content_type: str,
    block: str,
) -> dict:
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": common_fields["warc_date"],
        "WARC-Target-URI": common_fields["target_uri"],
        "WARC-Refers-To": common_fields["refers_to"],
        "WARC-Concurrent-To": concurrent_id if warc_type == "metadata" else None,
        "WARC-Source-Payload-Digest": common_fields["source_payload_digest"],
        "Content-Type": content_type,
    }
    record = format_record(headers, block.encode(errors="replace"))
    return common_fields | {
        "warc_type": warc_type,
        "record_id": record_id,
        "concurrent_to": concurrent_id,
        "record": record,
    }


def _derive_record_id(source_id: str, warc_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"


def _read_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    try:
        yield from split_records(
            gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record)
        if n_bytes >= 4 * MEGABYTE:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
