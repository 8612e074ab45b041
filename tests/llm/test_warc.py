"""Test derived WARC records and archive I/O. All pages, URLs and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import json

import pytest

from tests.llm.corpora import collect_sorted_by_id, with_conflicting_columns
from tickpane.llm.html_text import parse_html
from tickpane.llm.warc import derive_records, read_warc, write_warc
from tickpane.llm.warc_format import digest, digest_matches, format_record, parse_record

PAGE = (
    '<!DOCTYPE html><html><head><meta name=author content="A &amp; B"><title>Caf&eacute;\n menu</title>'
    '<style>p{}</style><script src="/app.js">var end = "</p>";</script></head><body><!-- <p>hidden</p> -->'
    "<h1>Thé</h1><p>1 < 2, <b>bo</b>ld <a title='a > b' HREF=\"/x?a=1&amp;b=2\">the <i>link</i></a><br>end"
)
PAGE_TEXT = "Café menu\nThé\n1 < 2, bold the link\nend"


def make_response_record(
    record_id: int, body: bytes, *http_headers: str, **warc_headers: str | None
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2025-03-01T00:00:00Z",
        "WARC-Target-URI": f"http://example.com/{record_id}",
        "WARC-Payload-Digest": digest(body),
    }
    block = (
        "\r\n".join(["HTTP/1.1 200 All Right", *http_headers, "", ""]).encode() + body
    )
    return format_record(
        headers
        | {name.replace("_", "-"): value for name, value in warc_headers.items()},
        block,
    )


def make_archive_df(spark, records: list[bytes | None]):
    return spark.createDataFrame(list(enumerate(records)), "doc_id int, record binary")


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    source = make_response_record(
        1,
        PAGE.encode(),
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        "X-Long: one\r\n two",
    )

    metadata, conversion = collect_sorted_by_id(
        derive_records(
            with_conflicting_columns(
                make_archive_df(spark, [source]), "source", "problem"
            )
        )
    )

    assert (metadata["concurrent_to"], conversion["concurrent_to"]) == (
        conversion["record_id"],
        metadata["record_id"],
    )
    for row, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        record = parse_record(row["record"])
        assert record.header("WARC-Type") == row["warc_type"] == warc_type
        assert record.header("WARC-Refers-To") == row["refers_to"] == "<urn:test:1>"
        assert record.header("WARC-Target-URI") == "http://example.com/1"
        assert record.header("WARC-Source-Payload-Digest") == digest(PAGE.encode())
        assert digest_matches(record.header("WARC-Block-Digest"), record.body)
        assert (row["source_intact"], row["problem"], row["source"]) == (
            True,
            None,
            "mine",
        )
    assert parse_record(conversion["record"]).body.decode() == PAGE_TEXT

    envelope = json.loads(parse_record(metadata["record"]).body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_record(source).headers)
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "All Right",
    }
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Vary": ["a", "b"],
        "X-Long": "one two",
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "Café menu",
            "Metas": [{"name": "author", "content": "A & B"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "/app.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2", "text": "the link"},
        ],
    }


def test_bodies_are_dechunked_decompressed_and_decoded(spark):
    compressed = gzip.compress(PAGE.encode())
    chunked = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    long_page = "<p>word" * 200_000
    records = [
        make_response_record(
            0, chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response_record(
            1, PAGE.encode("latin-1"), "content-type: text/html; charset=ISO-8859-1"
        ),
        make_response_record(2, b"<meta charset=latin-1>\xe9"),
        make_response_record(
            3, b"<b>\xff", "Content-Type: text/plain; charset=unheard-of"
        ),
        make_response_record(4, b""),
        make_response_record(5, long_page.encode()),
    ]
    rows = collect_sorted_by_id(
        derive_records(make_archive_df(spark, records)).filter(
            "warc_type = 'conversion'"
        )
    )
    texts = [parse_record(row["record"]).body.decode() for row in rows]
    assert texts == [
        PAGE_TEXT,
        PAGE_TEXT,
        "é",
        "<b>�",
        "",
        "\n".join(["word"] * 200_000),
    ]


def test_handles_malformed_and_edge_case_records(spark):
    records = [
        None,
        b"not a record",
        make_response_record(2, b"cut off")[:-8],
        make_response_record(3, b"", WARC_Type="request"),
        make_response_record(
            4, b"\x89PNG", "Content-Type: image/png", WARC_Target_URI=None
        ),
        make_response_record(5, b"not gzip", "Content-Encoding: gzip"),
        make_response_record(6, b"changed", WARC_Payload_Digest=digest(b"original")),
        make_response_record(6, b"changed", WARC_Payload_Digest=digest(b"original")),
    ]
    rows = collect_sorted_by_id(derive_records(make_archive_df(spark, records)))
    assert [
        (row["doc_id"], row["warc_type"], row["source_intact"], row["problem"])
        for row in rows[:-2]
    ] == [
        (0, None, None, "no WARC header"),
        (1, None, None, "no WARC header"),
        (2, None, None, "truncated block"),
        (4, "metadata", True, None),
        (5, "metadata", True, "unreadable compressed body"),
        (6, "metadata", False, None),
        (6, "conversion", False, None),
    ]
    assert [row["record"] for row in rows[-2:]] == [
        row["record"] for row in rows[-4:-2]
    ]
    assert derive_records(make_archive_df(spark, [])).collect() == []


def test_warc_write_read_round_trip(spark, tmp_path):
    records = [
        make_response_record(0, bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"),
        make_response_record(1, b""),
        make_response_record(2, PAGE.encode()),
    ]
    write_warc(make_archive_df(spark, [*records, None]), str(tmp_path / "out"))
    (tmp_path / "out" / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "out" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "out" / "cut.warc.gz").write_bytes(
        gzip.compress(records[1]) + gzip.compress(records[2])[:-40]
    )

    actual = [
        bytes(row.record) for row in read_warc(spark, str(tmp_path / "out")).collect()
    ]

    assert sorted(actual) == sorted([*records * 3, records[1], b""])


@pytest.mark.parametrize(
    "piece", ["<a ", "<a x='", "<!--", "<script>", "<title ", "<a =", "</"]
)
def test_unclosed_markup_extends_to_end_of_input(piece):
    assert parse_html("text" + piece * 100_000).text == "text"
