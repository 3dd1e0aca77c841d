"""Constants shared by all jobs: raw file schemas, key columns, and approach and model names."""

from enum import Enum, auto
from typing import NamedTuple

KEY = "provider_id"
LABEL = "label"
PEER_GROUP = "provider_type"
SCORE = "fraud_score"
WATCHLIST_KEY = "npi"
ROW_ORDER = "row_ord"
UNKNOWN = "Unknown"
SEED = 42


class FieldType(Enum):
    """The type of a raw field, which determines how it is cleaned."""

    ID = auto()
    NUMBER = auto()
    DATE = auto()
    TEXT = auto()
    UPPER_TEXT = auto()
    TITLE_TEXT = auto()


class Field(NamedTuple):
    """A required column of a raw file."""

    header: str
    name: str
    kind: FieldType

    @property
    def raw(self) -> str:
        """The column's name in a raw table."""
        return self.header.lower()


# Headers of the public provider billing file and their normalized column names.
BILLING_FIELDS = (
    Field("Rndrng_NPI", "provider_id", FieldType.ID),
    Field("Rndrng_Prvdr_Ent_Cd", "entity_type", FieldType.TEXT),
    Field("Rndrng_Prvdr_City", "city", FieldType.TITLE_TEXT),
    Field("Rndrng_Prvdr_State_Abrvtn", "state", FieldType.UPPER_TEXT),
    Field("Rndrng_Prvdr_RUCA", "ruca_code", FieldType.NUMBER),
    Field("Rndrng_Prvdr_Type", "provider_type", FieldType.TITLE_TEXT),
    Field("Rndrng_Prvdr_Mdcr_Prtcptg_Ind", "medicare_participation", FieldType.TEXT),
    Field("Tot_HCPCS_Cds", "total_hcpcs_codes", FieldType.NUMBER),
    Field("Tot_Benes", "total_beneficiaries", FieldType.NUMBER),
    Field("Tot_Srvcs", "total_services", FieldType.NUMBER),
    Field("Tot_Sbmtd_Chrg", "total_submitted_charge", FieldType.NUMBER),
    Field("Tot_Mdcr_Alowd_Amt", "total_allowed_amount", FieldType.NUMBER),
    Field("Tot_Mdcr_Pymt_Amt", "total_payment", FieldType.NUMBER),
    Field("Tot_Mdcr_Stdzd_Amt", "total_standardized_payment", FieldType.NUMBER),
    Field("Drug_Sprsn_Ind", "drug_suppression_indicator", FieldType.TEXT),
    Field("Bene_Avg_Risk_Scre", "avg_patient_risk_score", FieldType.NUMBER),
)

# Headers of the public exclusion list and their normalized column names.
EXCLUSION_FIELDS = (
    Field("LASTNAME", "last_name", FieldType.TEXT),
    Field("FIRSTNAME", "first_name", FieldType.TEXT),
    Field("MIDNAME", "middle_name", FieldType.TEXT),
    Field("BUSNAME", "business_name", FieldType.TEXT),
    Field("GENERAL", "general_category", FieldType.TEXT),
    Field("SPECIALTY", "specialty", FieldType.TEXT),
    Field("NPI", "npi", FieldType.ID),
    Field("CITY", "city", FieldType.UPPER_TEXT),
    Field("STATE", "state", FieldType.UPPER_TEXT),
    Field("EXCLTYPE", "exclusion_type", FieldType.TEXT),
    Field("EXCLDATE", "exclusion_date", FieldType.DATE),
    Field("REINDATE", "reinstatement_date", FieldType.DATE),
)

RAW_BILLING_KEY = "rndrng_npi"

WEIGHTED = "weighted"
UNDERSAMPLED = "undersampled"

# The model name under which each approach reports its final score.
ENSEMBLE_NAMES = {WEIGHTED: "Ensemble", UNDERSAMPLED: "IterativeEnsemble"}

# The weighted approach's four models and their score columns, in run report order.
MEMBER_SCORES = {
    "LogisticRegression": "lr_score",
    "GbtNominal": "gbt_nominal_score",
    "GbtOrdinal": "gbt_ordinal_score",
    "GbtTarget": "gbt_target_score",
}

# Each model's blend weight. Entry order sets the floating-point summation order, affecting ties.
BLEND_WEIGHTS = {
    "gbt_nominal_score": 0.05,
    "gbt_ordinal_score": 0.45,
    "gbt_target_score": 0.40,
    "lr_score": 0.10,
}
