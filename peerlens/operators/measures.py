"""Provider-level features: 19 billing measures and three flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from peerlens.functions.arithmetic import safe_divide
from peerlens.schema import UNKNOWN

BASE_MEASURES = (
    "total_hcpcs_codes",
    "total_beneficiaries",
    "total_services",
    "total_submitted_charge",
    "total_allowed_amount",
    "total_payment",
    "total_standardized_payment",
    "avg_patient_risk_score",
)


def _difference(left: str, right: str) -> Column:
    return col(left) - col(right)


# Derived measures as (operation, left operand, right operand).
UNIT_RATIOS = {
    "services_per_beneficiary": (safe_divide, "total_services", "total_beneficiaries"),
    "charge_per_service": (safe_divide, "total_submitted_charge", "total_services"),
    "payment_per_service": (safe_divide, "total_payment", "total_services"),
    "allowed_per_service": (safe_divide, "total_allowed_amount", "total_services"),
}
BILLING_PATTERNS = {
    "charge_to_allowed_ratio": (
        safe_divide,
        "total_submitted_charge",
        "total_allowed_amount",
    ),
    "payment_to_allowed_ratio": (safe_divide, "total_payment", "total_allowed_amount"),
    "standardized_to_payment_ratio": (
        safe_divide,
        "total_standardized_payment",
        "total_payment",
    ),
    "hcpcs_diversity_ratio": (safe_divide, "total_hcpcs_codes", "total_services"),
    "payment_charge_gap": (_difference, "total_payment", "total_submitted_charge"),
    "services_per_hcpcs": (safe_divide, "total_services", "total_hcpcs_codes"),
    "payment_per_risk": (safe_divide, "total_payment", "avg_patient_risk_score"),
}
MEASURES = (*BASE_MEASURES, *UNIT_RATIOS, *BILLING_PATTERNS)

FLAG_RULES = {
    "is_individual": "entity_type <=> 'I'",
    "is_participating": "medicare_participation <=> 'Y'",
    "drug_suppressed": f"drug_suppression_indicator IS DISTINCT FROM '{UNKNOWN}'",
}
FLAGS = tuple(FLAG_RULES)


def _with_derived_columns(providers: DataFrame, rules: dict) -> DataFrame:
    return providers.withColumns(
        {name: op(left, right) for name, (op, left, right) in rules.items()}
    )


def with_unit_ratios(providers: DataFrame) -> DataFrame:
    """Add services per beneficiary and the charge, payment and allowed amount per service."""
    return _with_derived_columns(providers, UNIT_RATIOS)


def with_measures(providers: DataFrame) -> DataFrame:
    """Add the eleven measures derived from the eight base measures."""
    return _with_derived_columns(providers, UNIT_RATIOS | BILLING_PATTERNS)


def with_flags(providers: DataFrame) -> DataFrame:
    """Add the three indicator columns as 0 or 1, never null."""
    flags = {name: expr(f"int({rule})") for name, rule in FLAG_RULES.items()}
    return providers.withColumns(flags)
