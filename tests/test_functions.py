"""Tests for column functions. All malformed values are synthetic."""

import csv
import io
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from peerlens.functions import csv_text
from peerlens.functions.parsing import parse_date, parse_id, parse_number, utc_date
from peerlens.functions.text import clean_text, title_case
from tests.helpers import apply_column_function

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def assert_maps(spark, function, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases)))) == cases
    )


def parse_csv(text):
    return transform(
        csv_text.split_records(text),
        lambda row: transform(csv_text.split_fields(row), csv_text.unquote),
    )


def test_clean_text_checks_null_markers_before_trimming(spark):
    cases = {
        None: None,
        "": None,
        "NA": None,
        "#N/A N/A": None,
        " NA ": "NA",
        "na": "na",
    }
    cases |= {" \t": "", "\xa0a b \n": "a b", "élan": "élan", "\x01x": "\x01x"}
    assert_maps(spark, clean_text, cases)


def test_title_case_capitalizes_each_letter_sequence(spark):
    cases = {
        "o'fallon": "O'Fallon",
        "WINSTON-SALEM": "Winston-Salem",
        "": "",
        None: None,
    }
    assert_maps(
        spark,
        title_case,
        cases | {"29th st.louis": "29Th St.Louis", "éL  ñu": "Él  Ñu"},
    )


@few_large_examples
@given(
    texts=st.lists(
        st.text("abZÉü'-.( 19\t\n\xa0", max_size=12), min_size=60, max_size=60
    )
)
def test_stripped_title_case_matches_python(spark, texts):
    actual = apply_column_function(
        spark, lambda text: title_case(clean_text(text)), texts
    )
    assert actual == [text.strip().title() if text else None for text in texts]


def test_parse_number(spark):
    valid = {"+12": 12.0, "12.": 12.0, ".5": 0.5, "1e3": 1000.0, "\xa0-2.5E-1\n": -0.25}
    invalid = [
        "1,000",
        "$5",
        "1d",
        "2f",
        "inf",
        "NaN",
        "0x1p3",
        "1e999",
        "١٢",
        "1 2",
        ".",
        "",
        None,
    ]
    assert_maps(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_id(spark):
    id_variants = [
        "3000000012",
        "03000000012",
        "3000000012.9",
        "3.000000012e9",
        " +3000000012 ",
    ]
    valid = dict.fromkeys(id_variants, 3000000012) | {
        "-7.9": -7,
        "0.0": 0,
        "1e-999999999": 0,
    }
    valid |= {"9223372036854775807": 2**63 - 1, "9007199254740993.0": 2**53 + 1}
    valid |= {
        "12.9999999999999999999": 12,
        "129999999999999999999999e-22": 12,
        "-.0012e+4": -12,
    }
    invalid = [
        "9223372036854775808",
        "9.3e18",
        "1e999999999",
        "12d",
        "PENDING",
        "",
        None,
    ]
    assert_maps(spark, parse_id, valid | dict.fromkeys(invalid))


def test_parse_date(spark):
    invalid = [
        "00000000",
        "20230230",
        "2023-01-15",
        "2023011",
        "20200229.0",
        " 20200229",
        "",
        None,
    ]
    valid = {"20200229": date(2020, 2, 29), "99991231": date(9999, 12, 31)}
    assert_maps(spark, parse_date, valid | dict.fromkeys(invalid))


def test_utc_date_ignores_session_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    cases = {
        "2024-03-01T23:59:59.9Z": date(2024, 3, 1),
        "1969-12-31T12:00:00Z": date(1969, 12, 31),
    }
    assert_maps(auckland_session, lambda text: utc_date(text.cast("timestamp")), cases)


def test_parse_csv_records(spark):
    cases = {
        '\ufeff"a",b\r\n\r\n1,"x ""y"", z\n"\n\n,\\': [
            ["a", "b"],
            ["1", 'x "y", z\n'],
            ["", "\\"],
        ],
        '5" pipe,b\nc\rd,""': [['5" pipe', "b"], ["c\rd", ""]],
        "\ufeff\n\r\n": [],
        None: None,
    }
    assert_maps(spark, parse_csv, cases)


def test_large_quoted_field_does_not_overflow_stack(spark):
    value = 'a"\n' * 200_000
    text = '"' + value.replace('"', '""') + '"' + ",x" * 50_000
    assert apply_column_function(spark, parse_csv, [text]) == [[[value, *"x" * 50_000]]]


@few_large_examples
@given(
    tables=st.lists(
        st.lists(
            st.lists(st.text('a,"\r\n \\é', max_size=5), min_size=1, max_size=4),
            max_size=4,
        ),
        min_size=25,
        max_size=25,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_python_csv_writer_output_round_trips(spark, tables, quoting):
    texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(table)
        texts.append(buffer.getvalue())
    assert apply_column_function(spark, parse_csv, texts) == tables
