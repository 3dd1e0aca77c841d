"""Categorical feature encoding: ordinal encoding and smoothed target encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from peerlens.operators.lookup import LookupTable
from peerlens.operators.ordering import with_row_index
from peerlens.runtime import checkpoint
from peerlens.schema import LABEL

MISSING_CATEGORY = "nan"
UNSEEN_CODE = -1
NO_FOLD = -1
MAX_CATEGORIES_PER_TASK = 200_000


def build_category_vocabulary(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each feature's distinct values, in code point order."""
    feature_values = array(
        *(struct(lit(f).alias("feature"), _vocabulary_category(f)) for f in features)
    )
    categories = checkpoint(rows.select(inline(feature_values)).distinct())
    cardinalities = dict(categories.groupBy("feature").count().collect())
    if all(size <= MAX_CATEGORIES_PER_TASK for size in cardinalities.values()):
        code = row_number().over(Window.partitionBy("feature").orderBy("category")) - 1
    else:
        categories, _ = with_row_index(categories, ["feature", "category"], "position")
        offsets = {
            f: sum(n for other, n in cardinalities.items() if other < f)
            for f in features
        }
        code = col("position") - _literal_map(offsets)[col("feature")]
    return categories.select("feature", "category", code.cast("int").alias("code"))


def vocabulary_lookup(vocabulary: DataFrame) -> LookupTable:
    return LookupTable(vocabulary, ["feature", "category"])


def with_category_codes(
    rows: DataFrame, vocabulary: LookupTable, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_code`` from a vocabulary, using ``UNSEEN_CODE`` for unseen categories."""
    for feature in features:
        keyed_df = rows.select(
            "*", lit(feature).alias("feature"), _vocabulary_category(feature)
        )
        rows = vocabulary.attach_to(keyed_df).selectExpr(
            "* EXCEPT (feature, category, code)",
            f"coalesce(code, {UNSEEN_CODE}) AS `{feature}_code`",
        )
    return rows


def fit_target_encoding(
    rows: DataFrame, features: Sequence[str], n_folds: int
) -> DataFrame:
    """Compute the smoothed positive rate per feature, category and held-out fold.

    Each rate is (positives + prior) / (rows + 1) over the remaining folds, where the prior is
    their overall positive rate. ``NO_FOLD`` holds nothing out and is used for non-training rows.
    Priors are stored in the rows with a null category.
    """
    feature_values = array(
        *(
            struct(lit(f).alias("feature"), _target_encoding_category(f))
            for f in features
        )
    )
    counts = (
        rows.select("fold", LABEL, inline(feature_values))
        .groupBy("feature", "category", "fold")
        .agg(count("*").alias("n"), F.sum(LABEL).alias("n_pos"))
        .selectExpr("*", f"explode(sequence({NO_FOLD}, {n_folds - 1})) AS left_out")
    )
    keys = ["feature", "left_out", "category"]
    out_of_fold_counts = checkpoint(
        counts.groupingSets([keys, keys[:2]], *keys).agg(
            expr("sum(if(fold = left_out, 0, n)) AS n"),
            expr("sum(if(fold = left_out, 0, n_pos)) AS n_pos"),
        )
    )
    prior = _prior(
        out_of_fold_counts.withColumn(
            "rate", expr("coalesce(try_divide(n_pos, n), 0D)")
        )
    )
    smoothed_rate = (col("n_pos") + prior) / (col("n") + 1)
    rate = when(isnull("category"), prior).otherwise(smoothed_rate)
    return out_of_fold_counts.select(*keys, rate.alias("rate"))


class TargetEncoder:
    """Adds ``<feature>_rate`` columns from the output of :func:`fit_target_encoding`."""

    def __init__(self, rates: DataFrame, features: Sequence[str]):
        self._features = features
        self._lookup = LookupTable(rates, ["feature", "category", "left_out"])
        self.table = self._lookup.table
        self._prior = _prior(self.table)

    def out_of_fold(self, rows: DataFrame) -> DataFrame:
        """Encode each row with rates that exclude its own ``fold``. A null fold uses all labels."""
        return self._attach(rows.withColumn("left_out", coalesce("fold", lit(NO_FOLD))))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Encode non-training rows with rates from the full training set."""
        return self._attach(rows.withColumn("left_out", lit(NO_FOLD)))

    def _attach(self, rows: DataFrame) -> DataFrame:
        for feature in self._features:
            keyed_df = rows.select(
                "*", lit(feature).alias("feature"), _target_encoding_category(feature)
            )
            rate = coalesce("rate", self._prior).alias(f"{feature}_rate")
            rows = self._lookup.attach_to(keyed_df).select(*rows.columns, rate)
        return rows.drop("left_out")


def _prior(rates: DataFrame) -> Column:
    """Look up the held-out fold's prior in a literal map with one entry per fold."""
    priors = dict(rates.filter("category IS NULL").select("left_out", "rate").collect())
    return _literal_map({NO_FOLD: 0.0} | priors)[col("left_out")]


def _literal_map(entries: dict) -> Column:
    return create_map(*(lit(item) for pair in entries.items() for item in pair))


def _vocabulary_category(feature: str) -> Column:
    return expr(f"coalesce(nullif(`{feature}`, ''), '{MISSING_CATEGORY}') AS category")


def _target_encoding_category(feature: str) -> Column:
    return expr(f"coalesce(`{feature}`, '') AS category")
