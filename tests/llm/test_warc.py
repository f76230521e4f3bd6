"""Tests for writing, normalising and reading WARC archives. The test pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from aircast.errors import InvalidDataError
from aircast.llm import warc
from aircast.llm.queries import archived_pages, read_corpus_table
from aircast.llm.warc_files import read_records, serialize_record
from tests.llm.support import bag, generate_text, table

SCHEMA = "page_id long, url string, html string"

PAGES = [
    (
        1,
        "http://example.com/ä\r\nWARC-Type: forged",
        "<p>é😀</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (2, None, None),
    (3, "http://example.com/empty", ""),
    (4, "http://example.com/long", generate_text(1, 300_000)),
    (5, "http://example.com/twice", "<p>a repeated row</p>"),
    (5, "http://example.com/twice", "<p>a repeated row</p>"),
    (None, "http://example.com/unnamed", "<p>hot</p>"),
    *(
        (page_id, f"http://example.com/{page_id}", "<p>hot</p>")
        for page_id in range(10, 200)
    ),
]


def expected_records(pages, min_revisit_bytes=0):
    ids_by_payload = defaultdict(list)
    for page_id, _, html in pages:
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        ids.sort(key=lambda page_id: (page_id is not None, page_id or 0), reverse=True)
        for rank, page_id in enumerate(ids):
            type_and_reference = (
                ("revisit", ids[0])
                if rank and len(payload) >= min_revisit_bytes
                else ("response", None)
            )
            yield page_id, len(payload), b32encode(
                hashlib.sha1(payload).digest()
            ).decode(), *type_and_reference


def is_one_member(content):
    decompressor = zlib.decompressobj(wbits=31)
    decompressor.decompress(content)
    return decompressor.eof and not decompressor.unused_data


@pytest.mark.parametrize("pages, min_revisit_bytes", [(PAGES, 0), (PAGES, 11), ([], 0)])
def test_pages_round_trip_through_indexed_gzip_members(
    spark, tmp_path, pages, min_revisit_bytes
):
    raw_dir = tmp_path / "whole 100%"
    indexed_dir = tmp_path / "indexed"
    archives_df = warc.write_archives(
        table(spark, pages, SCHEMA), str(raw_dir), min_revisit_bytes
    )
    warc.normalise_archives(archives_df, str(indexed_dir))
    result_df = warc.resolve_revisits(warc.read_archives(spark, str(indexed_dir)))
    assert bag(result_df) == Counter(expected_records(pages, min_revisit_bytes))

    raw_archives = [path.read_bytes() for path in raw_dir.glob("*.warc.gz")]
    normalised_archives = {
        path.name: path.read_bytes() for path in indexed_dir.glob("*.warc.gz")
    }
    assert all(map(is_one_member, raw_archives))
    assert sorted(map(gzip.decompress, raw_archives)) == sorted(
        map(gzip.decompress, normalised_archives.values())
    )
    for entry in warc.read_index(spark, str(indexed_dir)).collect():
        member = normalised_archives[entry.archive][entry.offset :][: entry.length]
        assert is_one_member(member) and entry.record_id.encode() in gzip.decompress(
            member
        )


def test_corrupt_archive_fails_in_strict_mode_and_is_partially_recovered_otherwise(
    spark, tmp_path
):
    records = [
        serialize_record(
            {"WARC-Target-URI": f"urn:{n}"}, generate_text(n, 5000).encode()
        )
        for n in range(6)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.warc.gz").write_bytes(gzip.compress(b"".join(records[:3])))
    (tmp_path / "in/cut.warc.gz").write_bytes(
        gzip.compress(b"".join(records[3:]))[:-100]
    )
    archives_df = warc.list_archives(spark, str(tmp_path / "in"))
    with pytest.raises(Exception, match="cut.warc.gz is damaged after 2 records"):
        warc.normalise_archives(archives_df, str(tmp_path / "strict"))

    report_df = warc.normalise_archives(
        archives_df.union(archives_df), str(tmp_path / "out"), strict=False
    )
    assert bag(report_df.select("records", col("damage").isNull())) == Counter(
        [(3, True), (2, False)]
    )
    (recovered_record,) = warc.read_archives(
        spark, str(tmp_path / "out"), col("url") == "urn:4"
    ).collect()
    assert recovered_record.payload == generate_text(4, 5000).encode()
    with pytest.raises(InvalidDataError, match="holds files"):
        warc.normalise_archives(archives_df, str(tmp_path / "in"))


def test_parses_folded_headers_preserves_bytes_and_rejects_malformed_records():
    raw = b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n  two\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    (record,) = read_records(io.BytesIO(raw))
    assert (
        record.fields["note"] == "one two"
        and record.payload() == b"abc"
        and record.to_bytes() == raw
    )
    for malformed in (b"junk\r\n", raw[:30], raw[:-6], raw.replace(b": 3", b": -3")):
        with pytest.raises(InvalidDataError):
            list(read_records(io.BytesIO(malformed)))


def test_sample_pages_round_trip(spark, small):
    assert bag(archived_pages(spark, small)) == Counter(
        expected_records(read_corpus_table(spark, small, "pages").collect())
    )
