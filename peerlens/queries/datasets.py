"""Queries for feature tables, training splits, class weights and categorical encodings."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.models.attribution import SAMPLE_SIZE
from peerlens.models.inputs import Encoder
from peerlens.operators import encoding, sampling
from peerlens.operators.peers import OUTLIER_SUMMARY
from peerlens.plans.scoring import run_from_raw
from peerlens.plans.workspace import FEATURES
from peerlens.queries import inputs
from peerlens.schema import KEY, LABEL, PEER_GROUP
from peerlens.sources.tables import write_table

CATEGORICAL = ("state", PEER_GROUP)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prior-year feature table: ID, label and 57 features with no label leakage."""
    return inputs.create_prior_year_workspace(spark, data_dir).read(FEATURES)


def raw_to_features(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Build the current-year feature table from the two raw files. No trained model is required."""
    workspace = inputs.create_workspace(spark)
    run_from_raw(inputs.raw_inputs(data_dir, limit), workspace, store=None)
    return workspace.read(FEATURES)


def trial_run_first_rows(
    spark: SparkSession, data_dir: str, limit: int = 5000
) -> DataFrame:
    """Smoke-test the feature pipeline on the first ``limit`` raw billing records."""
    features = raw_to_features(spark, data_dir, limit)
    return features.select(KEY, PEER_GROUP, "total_payment", LABEL, *OUTLIER_SUMMARY)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's ID, label and feature vector, with feature names in the metadata."""
    features = build_features(spark, data_dir)
    return Encoder.fit(features).encode(features).select(KEY, LABEL, "features")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an integer code to every state and specialty in the prior-year data."""
    return encoding.build_category_vocabulary(
        inputs.read_prior_providers(spark, data_dir), CATEGORICAL
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode current states and specialties with the saved prior-year vocabulary (-1 if unseen)."""
    workspace = inputs.create_workspace(spark)
    write_table(category_vocabulary(spark, data_dir), workspace.path("vocabulary"))
    vocabulary = encoding.vocabulary_lookup(workspace.read("vocabulary"))
    current_df = inputs.load_identified_providers(spark, data_dir)
    return encoding.with_category_codes(
        current_df.select(KEY, *CATEGORICAL), vocabulary, CATEGORICAL
    )


def target_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply smoothed, out-of-fold target encoding to state and specialty."""
    df = inputs.read_prior_providers(spark, data_dir).select(KEY, *CATEGORICAL, LABEL)
    df = df.withColumn("fold", sampling.fold_column(df))
    rates = encoding.fit_target_encoding(df, CATEGORICAL, sampling.N_FOLDS)
    return encoding.TargetEncoder(rates, CATEGORICAL).out_of_fold(df)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row weights that give the positive and negative classes equal total weight."""
    df = _labels(spark, data_dir)
    return df.withColumn("weight", sampling.LabelCounts.of(df).class_weight())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 80/20 train/test split with exact class proportions."""
    df = _labels(spark, data_dir)
    return df.withColumn("split", sampling.split_column(df))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to three deterministic, shuffled folds, stratified by label."""
    df = _labels(spark, data_dir)
    return df.withColumn("fold", sampling.fold_column(df))


def balanced_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 100 training bags, each with all positives and 200 randomly sampled negatives."""
    return sampling.build_balanced_bags(_labels(spark, data_dir)).select(
        "bag", KEY, LABEL
    )


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random sample of test providers used for feature attribution."""
    df = inputs.read_prior_providers(spark, data_dir).select(KEY, PEER_GROUP, LABEL)
    return sampling.sample_rows(
        df.filter(sampling.split_column(df) == "test"), SAMPLE_SIZE
    )


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_prior_providers(spark, data_dir).select(KEY, LABEL)
