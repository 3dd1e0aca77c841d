"""DuckDB reference SQL for billing measures and peer comparisons by specialty."""

from collections.abc import Iterable

from peerlens.operators.measures import BASE_MEASURES, FLAGS, MEASURES
from peerlens.queries.preparation_sql import IDENTIFIED_PROVIDERS, LABELED_PROVIDERS


def _expand_template(template: str, names: Iterable[str] = MEASURES) -> str:
    return ", ".join(template.replace("@", name) for name in names)


def _measures(source: str) -> str:
    return f"""
    SELECT provider_id, provider_type, {_expand_template("@", BASE_MEASURES)},
        coalesce(total_services / nullif(total_beneficiaries, 0), 0) AS services_per_beneficiary,
        coalesce(total_submitted_charge / nullif(total_services, 0), 0) AS charge_per_service,
        coalesce(total_payment / nullif(total_services, 0), 0) AS payment_per_service,
        coalesce(total_allowed_amount / nullif(total_services, 0), 0) AS allowed_per_service,
        coalesce(total_submitted_charge / nullif(total_allowed_amount, 0), 0)
            AS charge_to_allowed_ratio,
        coalesce(total_payment / nullif(total_allowed_amount, 0), 0) AS payment_to_allowed_ratio,
        coalesce(total_standardized_payment / nullif(total_payment, 0), 0)
            AS standardized_to_payment_ratio,
        coalesce(total_hcpcs_codes / nullif(total_services, 0), 0) AS hcpcs_diversity_ratio,
        total_payment - total_submitted_charge AS payment_charge_gap,
        coalesce(total_services / nullif(total_hcpcs_codes, 0), 0) AS services_per_hcpcs,
        coalesce(total_payment / nullif(avg_patient_risk_score, 0), 0) AS payment_per_risk,
        if(entity_type = 'I', 1, 0) AS is_individual,
        if(medicare_participation = 'Y', 1, 0) AS is_participating,
        if(drug_suppression_indicator = 'Unknown', 0, 1) AS drug_suppressed
    FROM ({source})"""


def _values(source: str) -> str:
    return f"UNPIVOT ({_measures(source)}) ON {_expand_template('@')} INTO NAME measure VALUE measure_value"


def _median(expr: str) -> str:
    sorted_values = f"list_sort(list({expr}))"
    return f"({sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1]) / 2"


def _baseline(source: str) -> str:
    return f"""
    SELECT provider_type, measure, count(*) AS n_providers, peer_median,
        {_median("abs(measure_value - peer_median)")} AS peer_mad
    FROM ({_values(source)})
    JOIN (
        SELECT provider_type, measure, {_median("measure_value")} AS peer_median
        FROM ({_values(source)}) WHERE provider_type != '' GROUP BY ALL
    ) USING (provider_type, measure)
    GROUP BY ALL"""


def _z_values(source: str, baseline_source: str) -> str:
    return f"""
    SELECT provider_id, provider_type, measure, measure_value, peer_median, peer_mad,
        coalesce((measure_value - peer_median) / nullif(peer_mad, 0), 0) AS z
    FROM ({_values(source)}) LEFT JOIN ({_baseline(baseline_source)}) USING (provider_type, measure)"""


def _outlier_summaries(source: str, baseline_source: str) -> str:
    return f"""
    SELECT provider_id, provider_type, count(peer_median) > 0 AS has_baseline,
        (count(*) FILTER (abs(z) > 2))::INTEGER AS n_extreme_z2,
        (count(*) FILTER (abs(z) > 3))::INTEGER AS n_extreme_z3,
        max(abs(z)) AS max_abs_z, sum(abs(z) ORDER BY measure) AS sum_abs_z
    FROM ({_z_values(source, baseline_source)}) GROUP BY ALL"""


def _percentile(column: str) -> str:
    return f"""CASE WHEN provider_type != '' THEN
        (rank() OVER (PARTITION BY provider_type ORDER BY {column})
            + (count(*) OVER (PARTITION BY provider_type, {column}) - 1) / 2)
        / count(*) OVER (PARTITION BY provider_type) END"""


_PRIOR = "FROM prior_providers"
_SUMMARY_COLUMNS = "n_extreme_z2, n_extreme_z3, max_abs_z, sum_abs_z"

PROVIDER_MEASURES = f"SELECT * EXCLUDE (provider_type) FROM ({_measures(_PRIOR)})"

PEER_BASELINE = _baseline(_PRIOR)

PEER_ZSCORES = f"""
SELECT provider_id, provider_type, {_expand_template("max(z) FILTER (measure = '@') AS z_@")}
FROM ({_z_values(_PRIOR, _PRIOR)}) GROUP BY ALL
"""

OUTLIER_SUMMARY = f"SELECT provider_id, {_SUMMARY_COLUMNS} FROM ({_outlier_summaries(_PRIOR, _PRIOR)})"

OUTLIER_REASONS = f"""
SELECT *, (row_number() OVER strongest_first)::INTEGER AS reason_rank
FROM ({_z_values(_PRIOR, _PRIOR)}) WHERE abs(z) > 3
WINDOW strongest_first AS (PARTITION BY provider_id ORDER BY abs(z) DESC, measure)
"""

CURRENT_MAIN_REASONS = f"""
WITH current AS MATERIALIZED ({IDENTIFIED_PROVIDERS})
SELECT provider_id,
    list(measure || [' low', ' usual', ' high'][sign(z) + 2] ORDER BY abs(z) DESC, measure)[:3]
        AS reasons
FROM ({_z_values("FROM current", "FROM current")}) GROUP BY provider_id
"""

PEER_PERCENTILES = f"""
SELECT provider_id, provider_type,
    {_percentile("total_payment")} AS pct_total_payment,
    {_percentile("charge_to_allowed_ratio")} AS pct_charge_to_allowed,
    {_percentile("services_per_beneficiary")} AS pct_services_per_bene,
    {_percentile("hcpcs_diversity_ratio")} AS pct_hcpcs_diversity,
    {_percentile("payment_charge_gap")} AS pct_payment_gap,
    {_percentile("payment_per_risk")} AS pct_payment_per_risk
FROM ({_measures(_PRIOR)})
"""

TOP_PEER_OUTLIERS = f"""
WITH labeled AS MATERIALIZED ({LABELED_PROVIDERS})
SELECT (row_number() OVER (ORDER BY sum_abs_z DESC, provider_id))::INTEGER AS risk_rank,
    provider_id, labeled.provider_type, state, {_SUMMARY_COLUMNS}, label
FROM labeled JOIN ({_outlier_summaries("FROM labeled", "FROM labeled")}) USING (provider_id)
QUALIFY risk_rank <= 200
"""

_FIRST_RECORDS = "(FROM provider_billing ORDER BY row_ord LIMIT 5000)"
OUTLIERS_IN_FIRST_RECORDS = f"""
WITH labeled AS MATERIALIZED ({LABELED_PROVIDERS.replace("provider_billing", _FIRST_RECORDS)})
SELECT provider_id, labeled.provider_type, total_payment, label, {_SUMMARY_COLUMNS}
FROM labeled JOIN ({_outlier_summaries("FROM labeled", "FROM labeled")}) USING (provider_id)
"""

OUTLIERS_AGAINST_PRIOR_YEAR = _outlier_summaries(IDENTIFIED_PROVIDERS, _PRIOR)

_STANDARDIZE_TEMPLATE = (
    "coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0) AS @"
)
STANDARDIZED_MEASURES = f"""
SELECT provider_id, {_expand_template(_STANDARDIZE_TEMPLATE, [*MEASURES, *FLAGS])} FROM ({_measures(_PRIOR)})
"""

SPECIALTY_DRIFT = f"""
SELECT provider_type, measure, earlier.n_providers AS prior_providers,
    earlier.peer_median AS prior_median, earlier.peer_mad AS prior_mad,
    later.n_providers, later.peer_median,
    (later.peer_median - earlier.peer_median) / nullif(earlier.peer_mad, 0) AS drift
FROM ({_baseline(_PRIOR)}) earlier
FULL JOIN ({_baseline(IDENTIFIED_PROVIDERS)}) later USING (provider_type, measure)
"""
