"""DuckDB reference SQL for cleaning, labeling and data quality audits."""

from peerlens.functions.text import MISSING_TOKENS
from peerlens.schema import BILLING_FIELDS, EXCLUSION_FIELDS, Field, FieldType

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def _clean_text(column: str) -> str:
    stripped = f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
    return f"CASE WHEN {column} NOT IN ({_MISSING_TOKENS_SQL}) THEN {stripped} END"


def _normalize_name(column: str) -> str:
    return f"nullif(upper({_clean_text(column)}), '')"


def _parse_number(column: str) -> str:
    pattern = rf"^{_WHITESPACE_PATTERN}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}*$"
    value = f"try_cast(regexp_extract({column}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _parse_id(column: str) -> str:
    return f"try_cast(trunc({_parse_number(column)}) AS BIGINT)"


def _parse_date(column: str) -> str:
    parsed_date = f"try_strptime({column}, '%Y%m%d')::DATE"
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') THEN {parsed_date} END"


def _title_case(column: str) -> str:
    tokens = rf"regexp_extract_all({_clean_text(column)}, '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


_CLEANERS = {
    FieldType.ID: _parse_id,
    FieldType.NUMBER: _parse_number,
    FieldType.DATE: _parse_date,
    FieldType.TEXT: _clean_text,
    FieldType.UPPER_TEXT: lambda column: f"upper({_clean_text(column)})",
    FieldType.TITLE_TEXT: _title_case,
}
_DEFAULTS = {FieldType.ID: "NULL", FieldType.NUMBER: "0"}


def _clean_field(field: Field) -> str:
    return _CLEANERS[field.kind](f"raw.{field.raw}")


def _clean_with_default(field: Field) -> str:
    return (
        f"coalesce({_clean_field(field)}, {_DEFAULTS.get(field.kind, repr('Unknown'))})"
    )


def _column_quality(field: Field) -> str:
    is_numeric = field.kind in _DEFAULTS
    value = (
        _clean_field(field) if is_numeric else f"nullif({_clean_text(field.raw)}, '')"
    )
    sign_counts = (
        ("count(*) FILTER (v = 0)", "count(*) FILTER (v < 0)")
        if is_numeric
        else ("NULL",) * 2
    )
    return f"""
    SELECT '{field.name}' AS column_name, count(*) AS n_rows, count(*) - count(t) AS n_missing,
        count(t) - count(v) AS n_invalid, count(v) AS n_valid,
        {sign_counts[0]} AS n_zero, {sign_counts[1]} AS n_negative
    FROM (SELECT {_clean_text(field.raw)} AS t, {value} AS v FROM provider_billing raw)"""


_BILLING_RECORDS = (
    f"SELECT *, {_parse_id('rndrng_npi')} AS provider_id FROM provider_billing"
)
_PROVIDER_IDS = (
    f"SELECT DISTINCT provider_id FROM ({_BILLING_RECORDS}) WHERE provider_id NOTNULL"
)
_EXCLUSION_RECORDS = f"""
SELECT row_ord, {", ".join(f"{_clean_field(field)} AS {field.name}" for field in EXCLUSION_FIELDS)}
FROM exclusion_list raw
"""
_STORED_COLUMNS = ", ".join([*(field.name for field in BILLING_FIELDS), "label"])

CLEAN_PROVIDERS = f"""
SELECT * EXCLUDE (row_ord),
    coalesce(total_services / nullif(total_beneficiaries, 0), 0) AS services_per_beneficiary,
    coalesce(total_submitted_charge / nullif(total_services, 0), 0) AS charge_per_service,
    coalesce(total_payment / nullif(total_services, 0), 0) AS payment_per_service,
    coalesce(total_allowed_amount / nullif(total_services, 0), 0) AS allowed_per_service
FROM (
    SELECT row_ord, {", ".join(f"{_clean_with_default(field)} AS {field.name}" for field in BILLING_FIELDS)}
    FROM provider_billing raw
)
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY provider_id)
"""

IDENTIFIED_PROVIDERS = (
    f"SELECT * FROM ({CLEAN_PROVIDERS}) WHERE provider_id IS NOT NULL"
)

CLEAN_EXCLUSIONS = f"""
SELECT * EXCLUDE (row_ord) FROM ({_EXCLUSION_RECORDS})
WHERE npi != 0
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY npi)
"""

LABELED_PROVIDERS = f"""
SELECT p.*, last_name, first_name, middle_name, business_name, general_category, specialty,
    e.city AS city_excl, e.state AS state_excl, exclusion_type, exclusion_date, reinstatement_date,
    (npi IS NOT NULL)::INTEGER AS label
FROM ({IDENTIFIED_PROVIDERS}) p LEFT JOIN ({CLEAN_EXCLUSIONS}) e ON provider_id = npi
"""

LABEL_DISTRIBUTION = f"""
SELECT label, count(*) AS n_providers, count(*) / sum(count(*)) OVER () AS share
FROM ({LABELED_PROVIDERS}) GROUP BY label
"""

LABELS_AT_YEAR_END = f"""
SELECT provider_id, label, (since IS NOT NULL)::INTEGER AS active_label, since AS excluded_since
FROM (
    SELECT provider_id, (count(npi) > 0)::INTEGER AS label,
        min(exclusion_date) FILTER (
            exclusion_date <= '2023-12-31' AND coalesce(reinstatement_date > '2023-12-31', true)
        ) AS since
    FROM ({_PROVIDER_IDS}) LEFT JOIN ({_EXCLUSION_RECORDS}) ON provider_id = npi AND npi != 0
    GROUP BY provider_id
)
"""

LABELS_WITH_ENTRY_COUNTS = f"""
SELECT provider_id, (npi IS NOT NULL)::INTEGER AS label,
    count(npi) OVER (PARTITION BY provider_id) AS n_entries,
    exclusion_type, exclusion_date, reinstatement_date
FROM ({_PROVIDER_IDS}) LEFT JOIN ({_EXCLUSION_RECORDS}) ON provider_id = npi AND npi != 0
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY row_ord) = 1
"""

MERGED_PROVIDERS = f"""
WITH this_year AS (SELECT {_STORED_COLUMNS} FROM ({LABELED_PROVIDERS}))
SELECT t.*, p.label AS previous_label, if(p.provider_id IS NULL, 'inserted', 'updated') AS action
FROM this_year t LEFT JOIN prior_providers p ON t.provider_id = p.provider_id
UNION ALL
SELECT {_STORED_COLUMNS}, label, 'kept' FROM prior_providers ANTI JOIN this_year USING (provider_id)
"""

EXPORTED_PROVIDERS = r"""
SELECT CASE WHEN COLUMNS(*)::VARCHAR != '' THEN COLUMNS(*) END AS "\0" FROM prior_providers
"""

KEY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, coalesce(sum(n), 0)::BIGINT AS n_rows,
        (SELECT count(*) - 1 FROM (DESCRIBE {table}))::INTEGER AS n_columns,
        coalesce(max(n) FILTER (id IS NULL), 0) AS n_without_id,
        coalesce(max(n) FILTER (id = 0), 0) AS n_zero_id,
        count(*) FILTER (id != 0) AS n_distinct_ids,
        coalesce(max(n) FILTER (id != 0), 0) AS max_rows_per_id
    FROM (SELECT {_parse_id(column)} AS id, count(*) AS n FROM {table} GROUP BY id)"""
    for table, column in (("provider_billing", "rndrng_npi"), ("exclusion_list", "npi"))
)

BILLING_QUALITY = " UNION ALL ".join(map(_column_quality, BILLING_FIELDS))

DROPPED_BILLING_RECORDS = f"""
WITH records AS ({_BILLING_RECORDS}),
kept AS (FROM records QUALIFY row_ord = min(row_ord) OVER (PARTITION BY provider_id))
SELECT r.row_ord, r.provider_id, k.row_ord AS kept_row_ord,
    CASE WHEN r.provider_id IS NULL THEN 'no_id'
        WHEN {" OR ".join(f"r.{f.raw} IS DISTINCT FROM k.{f.raw}" for f in BILLING_FIELDS[1:])}
        THEN 'conflict' ELSE 'copy' END AS reason
FROM records r LEFT JOIN kept k ON r.provider_id = k.provider_id
WHERE r.row_ord IS DISTINCT FROM k.row_ord
"""

EXCLUSION_MATCHES = f"""
SELECT coalesce(exclusion_type, 'Unknown') AS exclusion_type, count(*) AS n_records,
    count(*) FILTER (fate = 'without id') AS n_without_id,
    count(*) FILTER (fate = 'repeat') AS n_repeats,
    count(*) FILTER (fate = 'matched') AS n_matched,
    count(*) FILTER (fate = 'unmatched') AS n_unmatched
FROM (
    SELECT exclusion_type,
        CASE WHEN coalesce(npi, 0) = 0 THEN 'without id'
            WHEN row_ord > min(row_ord) OVER (PARTITION BY npi) THEN 'repeat'
            WHEN npi IN ({_PROVIDER_IDS}) THEN 'matched' ELSE 'unmatched' END AS fate
    FROM ({_EXCLUSION_RECORDS})
)
GROUP BY 1
"""

CANDIDATES_BY_NAME = f"""
WITH providers AS (
    SELECT provider_id, label, {_normalize_name("rndrng_prvdr_last_org_name")} AS listed_name,
        {_normalize_name("rndrng_prvdr_city")} AS town, {_normalize_name("rndrng_prvdr_state_abrvtn")} AS region
    FROM ({_BILLING_RECORDS}) JOIN ({LABELED_PROVIDERS}) USING (provider_id)
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY provider_id)
)
SELECT row_ord, listed_name, count(p.provider_id) AS n_candidates,
    if(n_candidates = 1, min(p.provider_id), NULL) AS provider_id,
    if(n_candidates = 1, min(p.label), NULL) AS label
FROM (
    SELECT row_ord, coalesce({_normalize_name("lastname")}, {_normalize_name("busname")}) AS listed_name,
        {_normalize_name("city")} AS town, {_normalize_name("state")} AS region
    FROM exclusion_list WHERE coalesce({_parse_id("npi")}, 0) = 0
) LEFT JOIN providers p USING (listed_name, town, region)
GROUP BY row_ord, listed_name
"""
