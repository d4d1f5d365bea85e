"""Tests for WARC reading and writing. All pages and corrupt records are synthetic."""

import base64
import hashlib
import struct

import pytest
import zstandard

from offerpath.checks import InputError
from offerpath.llm import queries, warc, warc_format
from tests.llm.corpus import load_fixture_rows, generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(body: bytes = b"body") -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2025\r\n"
        b"Note: folded\r\n line\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(body), body)
    )


def read(archive: bytes) -> list[warc_format.Record]:
    return list(warc_format.read_archive(archive, max_record_bytes=10**6))


@pytest.mark.parametrize("packed", [bytes, zstandard.compress])
def test_dictionary_is_loaded_from_leading_frame(packed):
    bodies = [generate_text(seed, 50).encode() for seed in range(100)]
    dictionary = zstandard.train_dictionary(
        2000, [make_warc_record(body) for body in bodies]
    )
    frames = [
        zstandard.ZstdCompressor(dict_data=dictionary).compress(make_warc_record(b))
        for b in bodies
    ]
    content = packed(dictionary.as_bytes())
    dict_frame = struct.pack("<II", 0x184D2A5D, len(content)) + content
    records = read(
        dict_frame + (struct.pack("<II", 0x184D2A51, 2) + b"hi").join(frames)
    )
    assert [record.payload for record in records] == bodies
    assert (
        records[0].offset == len(dict_frame)
        and records[0].headers["note"] == "folded line"
    )
    assert all(record.error for record in read(b"".join(frames)))


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (zstandard.compress(make_warc_record().replace(b"1.0", b"9.9")), "version"),
        (
            zstandard.compress(make_warc_record().replace(b"WARC-Date", b"Date")),
            "lacks warc-date",
        ),
        (zstandard.compress(make_warc_record().replace(b"Note:", b"Note")), "colon"),
        (
            zstandard.compress(make_warc_record().replace(b": 4", b": 5")),
            "Content-Length",
        ),
        (zstandard.compress(make_warc_record()[:-2]), "Content-Length"),
        (zstandard.compress(make_warc_record() * 2), "Content-Length"),
        (
            zstandard.compress(
                make_warc_record().replace(
                    b"Note", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nNote"
                )
            ),
            "Digest",
        ),
        (zstandard.compress(make_warc_record(bytes(2 * 10**6))), "more than"),
        (b"no frame at all", "zstd"),
    ],
)
def test_reader_reports_corrupt_record_and_continues(damaged, error):
    valid_frame = zstandard.compress(make_warc_record())
    first, corrupt, last = read(valid_frame + damaged + valid_frame)
    assert first.payload == last.payload == b"body"
    assert corrupt.offset == len(valid_frame) and error in corrupt.error


def test_truncated_file_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        (zstandard.compress(make_warc_record()) * 2)[:-5]
    )
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    lenient_df = warc.read_archives(spark, str(tmp_path), strict=False).select(
        "payload", "error"
    )
    assert_rows(lenient_df, [(b"body", None), (None, "the frame is cut short")])
    with pytest.raises(Exception, match="cut short"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_written_archives_are_standard_zstd_with_dictionary(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id, 99))
        for page_id in range(150)
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, rows)
    warc.write_archives(pages_df.coalesce(1), str(tmp_path), archive_bytes=60_000)
    archives = [path.read_bytes() for path in sorted(tmp_path.glob("*.warc.zst"))]
    magic, size = struct.unpack_from("<II", archives[0])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archives[0][8 : 8 + size])
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        archives[0], read_across_frames=True
    )
    assert magic == 0x184D2A5D and reader.read().count(b"WARC/1.1\r\n") == len(
        read(archives[0])
    )
    assert len(archives) > 1 and sum(len(read(archive)) for archive in archives) == 150
    with pytest.raises(InputError, match="not empty"):
        warc.write_archives(pages_df, str(tmp_path))


def test_small_payloads_are_never_written_as_revisit_records(spark, tmp_path):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(i, "u", "abc" if i < 2 else "abcd") for i in range(4)]
    )
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=4)
    records_df = warc.read_archives(spark, str(tmp_path)).selectExpr(
        "headers['warc-type']", "payload"
    )
    assert_rows(
        records_df,
        [*[("response", b"abc")] * 2, ("revisit", b""), ("response", b"abcd")],
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).collect() == []


def test_round_trip_query_returns_all_fixture_and_edge_case_pages(spark, tmp_path):
    rows = load_fixture_rows("pages", "page_id", "url", "html")
    rows += [
        (1000 + i, "http://a.example/ü\r\nX: y", "é\r\n\r\nWARC/1.1") for i in range(99)
    ]
    rows += [(2000, None, None), (2001, "", ""), (None, "u", "")]
    rows += [(2002, "u", generate_text(0, 300_000))] * 2
    with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    max_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(rows, key=lambda row: row[0] or 0)
    }

    def build_expected_row(page_id: int | None, html: str) -> tuple:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        type_and_ref = (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        return page_id, len(html.encode()), digest, *type_and_ref

    result_df = queries.warc_round_trip(spark, str(tmp_path))
    assert_rows(
        result_df,
        [build_expected_row(page_id, html or "") for page_id, _, html in rows],
    )
