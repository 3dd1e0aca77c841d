"""Record linkage between providers and exclusion entries that have no id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    upper,
    zeroifnull,
)

from peerlens.functions.parsing import parse_id
from peerlens.functions.text import clean_text
from peerlens.operators.cleaning import parse_exclusions, with_provider_id
from peerlens.operators.labeling import label_providers
from peerlens.operators.lookup import LookupTable
from peerlens.operators.ordering import first_per_key
from peerlens.schema import KEY, LABEL, ROW_ORDER, WATCHLIST_KEY

_JOIN_KEYS = ["listed_name", "city", "state"]


def link_by_name(billing: DataFrame, exclusions: DataFrame) -> DataFrame:
    """For each raw exclusion without a valid id, count providers matching on name, city and state.

    Unique matches include the provider's id and label for analyst review; no label is changed.
    Providers are aggregated by join key first, so common names cannot cause join fan-out.
    """
    deduplicated_df = first_per_key(
        with_provider_id(billing).dropna(subset=KEY), KEY, ROW_ORDER
    )
    providers = deduplicated_df.select(
        KEY,
        _normalize_join_key("rndrng_prvdr_last_org_name").alias("listed_name"),
        _normalize_join_key("rndrng_prvdr_city").alias("city"),
        _normalize_join_key("rndrng_prvdr_state_abrvtn").alias("state"),
    )
    excluded_ids = parse_exclusions(exclusions).select(WATCHLIST_KEY).distinct()
    exclusions_without_id = exclusions.filter(
        zeroifnull(parse_id(col(WATCHLIST_KEY))) == 0
    ).select(
        ROW_ORDER,
        coalesce(_normalize_join_key("lastname"), _normalize_join_key("busname")).alias(
            "listed_name"
        ),
        _normalize_join_key("city").alias("city"),
        _normalize_join_key("state").alias("state"),
    )
    unique_match_cols = (
        expr(f"if(count(*) = 1, min({name}), NULL) AS {name}") for name in (KEY, LABEL)
    )
    candidates = (
        label_providers(providers, excluded_ids)
        .groupBy(*_JOIN_KEYS)
        .agg(count("*").alias("n"), *unique_match_cols)
        .join(exclusions_without_id.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS)
    )
    linked_df = LookupTable(candidates, _JOIN_KEYS).attach_to(exclusions_without_id)
    return linked_df.selectExpr(
        ROW_ORDER, "listed_name", "zeroifnull(n) AS n_candidates", KEY, LABEL
    )


def _normalize_join_key(column: str) -> Column:
    return nullif(upper(clean_text(col(column))), lit(""))
