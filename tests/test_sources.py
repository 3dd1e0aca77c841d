"""Tests for raw files, uploads, exports and reports. All test data is synthetic."""

import csv
import io
import json
import random
from datetime import date

import pytest
from peerlens.operators import cleaning
from peerlens.queries import inputs
from peerlens.runtime import create_small_df
from peerlens.schema import BILLING_FIELDS
from peerlens.sources import csv_files, exports, tables
from peerlens.sources.raw import read_billing
from tests.helpers import assert_same_rows

HEADERS = [field.header for field in BILLING_FIELDS]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    header = ",".join(["Extra", *reversed(HEADERS)])
    record = "x" + "," * 14 + '"a ""b"",\n\\c",I,12'
    (tmp_path / "billing.csv").write_text(
        f"\ufeff{header}\n{record}\n", encoding="utf-8"
    )
    (row,) = read_billing(spark, str(tmp_path / "billing.csv")).collect()
    assert (row.rndrng_npi, row.rndrng_prvdr_city) == ("12", 'a "b",\n\\c')


def test_file_order_is_preserved_across_input_splits(spark, tmp_path):
    for name, ids in (("a.csv", range(300)), ("b.csv", range(1000))):
        records = [f"{i},{name}{copy_index}" for copy_index in range(3) for i in ids]
        (tmp_path / name).write_text("\n".join([",".join(HEADERS), *records]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    billing_df = read_billing(session, str(tmp_path))
    assert billing_df.rdd.getNumPartitions() > 4
    deduped_counts = cleaning.clean_providers(billing_df).groupBy("entity_type").count()
    assert dict(deduped_counts.collect()) == {"a.csv0": 300, "b.csv0": 700}


def test_multiline_fields_are_parsed_across_splits_with_mixed_column_orders(
    spark, tmp_path
):
    rng = random.Random(0)
    tokens = ['"', "\n", "\r\n", "\n\n", ",", "word", '",\n"']
    cities = ["<" + "".join(rng.choices(tokens, k=i % 5)) + ">" for i in range(600)]
    cities[300] = "a field that fills whole splits\n" * 300
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [HEADERS, *([i, "I", c] for i, c in enumerate(cities)), []]
        )
        file.write('600,I,5" disk\n601,I,last')
    (tmp_path / "b.csv").write_text(
        ",".join(HEADERS[::-1]) + "\n" + "," * 13 + '"x,y",O,602\n'
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    assert csv_files.read_lines(session, str(tmp_path)).rdd.getNumPartitions() > 20
    result = read_billing(session, str(tmp_path)).orderBy("row_ord").collect()
    expected = enumerate([*cities, '5" disk', "last", "x,y"])
    assert [(int(row.rndrng_npi), row.rndrng_prvdr_city) for row in result] == list(
        expected
    )


def test_error_lists_all_missing_columns(spark, tmp_path):
    (tmp_path / "billing.csv").write_text(",".join(HEADERS[1:-1]))
    with pytest.raises(
        tables.MissingColumnsError, match="Rndrng_NPI, Bene_Avg_Risk_Scre"
    ):
        read_billing(spark, str(tmp_path / "billing.csv"))


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            tables.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_export_round_trip(spark, tmp_path):
    texts = [' a,"b" ', "NA", "x\\", '\\"', "a\nb", "a\r\nb", "\r"]
    texts += ["#", " ", '"', '""', "é\t", None]
    rows = [
        (2**62 + i, text, i / 7e9, date(2020, 2, 29), text)
        for i, text in enumerate(texts)
    ]
    schema = "id long, text string, amount double, day date, last string"
    path = str(tmp_path / "new" / "export")
    for _ in range(2):
        df = create_small_df(
            spark, [*rows, (0, "", None, None, "")], schema
        ).repartition(2)
        exports.write_csv(df, path)
    expected = create_small_df(spark, [*rows, (0, None, None, None, None)], schema)
    assert_same_rows(
        exports.read_csv(spark, path, expected.schema), expected, tolerance=0
    )
