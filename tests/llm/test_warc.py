"""Tests for WARC reading and writing. All pages and archives, even corrupt ones, are synthetic."""

import gzip
import re
import zlib

import pytest
from pyspark.errors import PySparkException

from peerlens.llm import warc
from peerlens.operators import lookup
from peerlens.runtime import create_small_df
from tests.helpers import physical_plan
from tests.llm.helpers import random_text, with_conflicting_columns

FAKE_RECORD_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n é"


def make_pages_df(spark, *rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        remaining = decompressor.unused_data


def test_payloads_are_deduplicated_and_round_trip(spark, tmp_path):
    payloads = [
        None,
        FAKE_RECORD_PAYLOAD,
        "",
        random_text(0, 300_000),
        FAKE_RECORD_PAYLOAD,
        "<p>",
        *["<b>hot</b>"] * 60,
    ]
    rows = [(i, f"http://example.com/{i}", html) for i, html in enumerate(payloads)]
    bad_url_rows = [(100, None, "<p>"), (101, "http://example.com/a b\r\nX: y", "<i>")]
    pages_df = make_pages_df(
        spark, *rows[::-1], *bad_url_rows, rows[1], rows[4], (None, "u", "no id")
    )
    files = warc.write_archives(pages_df, str(tmp_path), archive_bytes=2000).collect()
    assert sum(file.n_records for file in files) == len(rows) + 2 and len(files) > 8

    records_df = warc.resolve_revisits(warc.read_records(spark, str(tmp_path)))
    actual = {row.page_id: row for row in records_df.collect()}
    for page_id, _, html in [*rows, *bad_url_rows]:
        first_id = next(
            i for i, _, other in [*rows, *bad_url_rows] if (other or "") == (html or "")
        )
        expected = ("response", None) if first_id == page_id else ("revisit", first_id)
        assert (actual[page_id].record_type, actual[page_id].refers_to) == expected
        assert actual[page_id].payload == (html or "").encode()
    assert actual[100].url == "urn:page:100"
    assert actual[101].url == "http://example.com/a%20b%0D%0AX:%20y"

    raw_records = [
        record
        for path in tmp_path.glob("*.warc.gz")
        for record in iter_gzip_members(path)
    ]
    assert len(raw_records) == len(actual) + len(files)
    assert sum(b"<b>hot</b>" in record for record in raw_records) == 1
    referenced_ids = {
        m.decode()
        for r in raw_records
        for m in re.findall(rb"WARC-Refers-To: (\S+)", r)
    }
    assert referenced_ids == {actual[page_id].record_id for page_id in (0, 1, 5, 6)}


def test_payloads_below_min_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark, (1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")
    )
    warc.write_archives(pages_df, str(tmp_path), min_bytes=3)
    revisits_df = warc.read_records(spark, str(tmp_path)).filter(
        "record_type = 'revisit'"
    )
    assert [row.page_id for row in revisits_df.collect()] == [4]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_broadcast_avoids_payload_shuffle_and_matches_shuffle_fallback(
    spark, tmp_path, monkeypatch
):
    def write_and_read(df, name):
        warc.write_archives(df, str(tmp_path / name))
        records_df = warc.read_records(spark, str(tmp_path / name))
        return sorted(records_df.select("page_id", "record_type").collect())

    ids_df = spark.range(0, 40, 1, spark.sparkContext.defaultParallelism)
    pages_df = ids_df.selectExpr(
        "id AS page_id", "'u' AS url", "string(id % 3) AS html"
    )
    expected = [(i, "response" if i < 3 else "revisit") for i in range(40)]
    captured_dfs, original_settle = [], warc.settle
    monkeypatch.setattr(
        warc, "settle", lambda df: captured_dfs.append(df) or original_settle(df)
    )
    assert write_and_read(pages_df, "in place") == expected
    assert "hashpartitioning" not in physical_plan(captured_dfs[-1])
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    assert (
        write_and_read(pages_df.union(pages_df.filter("page_id < 9")), "shuffled")
        == expected
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.write_archives(make_pages_df(spark), str(tmp_path)).isEmpty()
    assert warc.resolve_revisits(warc.read_records(spark, str(tmp_path))).isEmpty()


def test_reads_third_party_archives_and_raises_on_corruption(spark, tmp_path):
    format_record = (
        "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x>\r\n"
        "{}Content-Length: 2\r\n\r\nhi\r\n\r\n"
    ).format
    unknown_digest = "WARC-Payload-Digest: sha1:AAAA\r\n"
    raw_records = (
        format_record("request", ""),
        format_record("response", ""),
        format_record("revisit", unknown_digest),
    )
    (tmp_path / "plain.warc").write_bytes("".join(raw_records).encode())
    records_df = warc.resolve_revisits(warc.read_records(spark, str(tmp_path)))
    payloads = dict(records_df.select("record_type", "payload").collect())
    assert payloads == {"response": b"hi", "revisit": None}
    for corrupt_record, message in (
        (raw_records[1][:-3], "cut off"),
        (format_record("response", unknown_digest), "digest"),
    ):
        (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(corrupt_record.encode()))
        with pytest.raises(PySparkException, match=f"bad.warc.gz.*{message}"):
            warc.read_records(spark, str(tmp_path)).collect()
