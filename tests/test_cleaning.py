"""Tests for cleaning, labeling and their audits. All names and IDs are synthetic."""

import pytest

from peerlens.operators import audits, cleaning
from peerlens.schema import BILLING_FIELDS
from tests.helpers import make_raw_df


def make_billing_df(spark, *npis):
    return make_raw_df(spark, BILLING_FIELDS, *({"rndrng_npi": npi} for npi in npis))


def test_deduplication_keeps_first_record_per_provider_id(spark):
    billing_df = make_raw_df(
        spark,
        BILLING_FIELDS,
        {"row_ord": 9, "rndrng_npi": "7", "tot_mdcr_pymt_amt": "99", "tot_srvcs": "3"},
        {
            "row_ord": 2,
            "rndrng_npi": "07.0",
            "tot_mdcr_pymt_amt": "10",
            "rndrng_prvdr_city": " ",
        },
        {"row_ord": 4, "rndrng_npi": "?", "tot_mdcr_pymt_amt": "-8", "tot_srvcs": "2"},
        {"row_ord": 5},
    )
    providers = {
        row.provider_id: row for row in cleaning.clean_providers(billing_df).collect()
    }
    assert providers.keys() == {7, None}
    provider = providers[7]
    assert (
        provider.total_payment,
        provider.total_services,
        provider.payment_per_service,
    ) == (10, 0, 0)
    assert (provider.city, provider.state) == ("", "Unknown")
    assert providers[None].payment_per_service == -4


@pytest.mark.parametrize("per_task", [1, 100])
def test_limit_records_keeps_first_records_in_file_order(spark, monkeypatch, per_task):
    monkeypatch.setattr(cleaning, "MAX_RECORDS_PER_TASK", per_task)
    billing_df = make_raw_df(
        spark, BILLING_FIELDS, *({"row_ord": n} for n in (50, 3, 900, 7))
    )
    assert sorted(
        row.row_ord for row in cleaning.limit_records(billing_df, 3).collect()
    ) == [3, 7, 50]


def test_dropped_records_audit_distinguishes_duplicates_from_conflicts(spark):
    billing_df = make_raw_df(
        spark,
        BILLING_FIELDS,
        {"rndrng_npi": "7", "tot_benes": "1"},
        {"rndrng_npi": "7.0", "tot_benes": "1"},
        {"rndrng_npi": "7", "tot_benes": "1", "tot_srvcs": ""},
        {"rndrng_npi": "x"},
        {"rndrng_npi": "8"},
    )
    dropped_df = audits.find_dropped_billing_records(billing_df).select(
        "row_ord", "kept_row_ord", "reason"
    )
    assert sorted(dropped_df.collect()) == [
        (1, 0, "copy"),
        (2, 0, "conflict"),
        (3, None, "no_id"),
    ]


def test_audits_return_zero_counts_for_empty_input(spark):
    empty_df = make_billing_df(spark)
    assert audits.profile_keys(empty_df, "rndrng_npi", "b").collect() == [
        ("b", 0, 16, 0, 0, 0, 0)
    ]
    assert [
        row.n_rows for row in audits.profile_billing_quality(empty_df).collect()
    ] == [0] * 16
