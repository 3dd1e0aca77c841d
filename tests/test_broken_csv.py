"""Tests for unbalanced CSV quotes and row limits. All files and malformed records are synthetic."""

import csv
import io
import random

import pytest
from peerlens.plans.preparation import RawInputs, prepare
from peerlens.schema import BILLING_FIELDS
from peerlens.sources import csv_files
from peerlens.sources.raw import MalformedRecordError, read_billing, recover_csv
from peerlens.sources.tables import read_table

HEADERS = [field.header for field in BILLING_FIELDS]
FRAGMENTS = ['"', "\n", "\r\n", "\r", "\n\n", ",", "word", '",\n"', " "]


@pytest.fixture
def splitting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    return session


def make_csv_line(values, ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer).writerow([*values, *["0"] * (len(HEADERS) - len(values))])
    return buffer.getvalue().removesuffix("\r\n") + ending


def write(path, records):
    path.write_text(make_csv_line(HEADERS) + "".join(records), newline="")
    return str(path)


def ids(df):
    return [int(row.rndrng_npi) for row in df.orderBy("row_ord").collect()]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quarantines_only_records_with_unbalanced_quotes(splitting, tmp_path, ending):
    rng = random.Random(ending)
    records = []
    expected = []
    line_no = 2
    for record_id in range(1500):
        texts = (
            "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 0, 1, 3])))
            for _ in range(2)
        )
        values = [str(record_id), *texts]
        record = make_csv_line(values, ending)
        if record.count("\n") == 1 and (rng.random() < 0.15 or record_id > 1495):
            record, row = f'"{record}', ("set_aside", None, None, None)
        else:
            row = ("read", *(value or None for value in values))
        records.append(record)
        expected.append((line_no, *row))
        line_no += record.count("\n")
    path = write(tmp_path / "billing.csv", records)
    quarantine_path = str(tmp_path / "aside")

    actual_df = recover_csv(splitting, path, HEADERS[:3], quarantine_path)
    assert sorted(actual_df.drop("file").collect()) == expected
    malformed = [
        (row[0], r.removesuffix(ending))
        for row, r in zip(expected, records)
        if r[0] == '"'
    ]
    quarantine_df = read_table(splitting, quarantine_path).filter(
        "endswith(file, '/billing.csv')"
    )
    assert (
        sorted(quarantine_df.drop("file").collect()) == malformed
        and len(malformed) > 50
    )


def test_ambiguous_opening_and_closing_quotes_are_resolved_across_splits(
    splitting, tmp_path
):
    records = [f'{record_id},I,"\n"\n' for record_id in range(1200)]
    df = read_billing(splitting, write(tmp_path / "billing.csv", records))
    assert ids(df.filter(df.rndrng_prvdr_city == "\n")) == list(range(1200))


def test_raises_when_quoted_field_exceeds_max_record_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_RECORD_LINES", 5)
    records = [make_csv_line([1, "I", "a\n" * 4]), make_csv_line([2, "I", "a\n" * 5])]
    with pytest.raises(MalformedRecordError, match="line 7 "):
        read_billing(spark, write(tmp_path / "billing.csv", records))


def test_limit_reads_only_leading_splits(splitting, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_LINES", 10)
    monkeypatch.setattr(csv_files, "MAX_RUN_BYTES", 10_000)
    for name, record_ids in (
        ("a", range(3)),
        ("b 1", range(3, 7)),
        ("d", range(10**6, 10**6 + 9)),
    ):
        write(
            tmp_path / f"{name}.csv",
            [make_csv_line([record_id]) for record_id in record_ids],
        )
    records = [
        make_csv_line([record_id, "I", "a\n" * (record_id % 4)])
        for record_id in range(7, 5000)
    ]
    records[307] = '"' + make_csv_line([314])
    write(tmp_path / "c.csv", records)

    original_read_lines = csv_files.read_lines

    def read_lines_with_guard(*args):
        guard = "split < 40000 AND NOT endswith(file, 'd.csv') OR line < 0"
        return original_read_lines(*args).filter(
            f"assert_true({guard}, 'read too far') IS NULL"
        )

    monkeypatch.setattr(csv_files, "read_lines", read_lines_with_guard)
    df = read_billing(splitting, str(tmp_path), limit=300)
    assert (
        ids(df) == list(range(300)) and (tmp_path / "c.csv").stat().st_size > 4 * 40000
    )
    assert df.filter("rndrng_npi = 299").first().rndrng_prvdr_city == "a\n" * 3
