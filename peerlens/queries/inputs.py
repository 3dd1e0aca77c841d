"""Input table readers and intermediate results shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import cleaning, labeling
from peerlens.plans import preparation
from peerlens.plans.workspace import Workspace
from peerlens.runtime import new_scratch_path, ensure_min_partitions
from peerlens.schema import KEY
from peerlens.session import apply_runtime_defaults
from peerlens.sources.raw import read_billing, read_exclusions

BILLING = "provider_billing"
EXCLUSIONS = "exclusion_list"
UPLOADS = "csv_uploads"
PRIOR_PROVIDERS = "prior_providers"
MODEL_SCORES = "model_scores"
BAGGED_SCORES = "bagged_scores"
RUN_REPORTS = "run_reports"
SCORE_SPLITS = "score_splits"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_runtime_defaults(spark).read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def raw_inputs(data_dir: str, limit: int | None = None) -> preparation.RawInputs:
    paths = table_path(data_dir, BILLING), table_path(data_dir, EXCLUSIONS)
    return preparation.RawInputs(*paths, limit)


def create_workspace(spark: SparkSession, root: str | None = None) -> Workspace:
    """Create a workspace at ``root``, or an empty one in the session's shared scratch directory."""
    return Workspace(apply_runtime_defaults(spark), root or new_scratch_path(spark))


def billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_billing(apply_runtime_defaults(spark), table_path(data_dir, BILLING))


def exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exclusions(
        apply_runtime_defaults(spark), table_path(data_dir, EXCLUSIONS)
    )


def read_prior_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, PRIOR_PROVIDERS)


def read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw run reports with enough partitions to parse them in parallel.

    Reports compress well, so even a small file can hold enough JSON to keep all cores busy.
    """
    return ensure_min_partitions(table(spark, data_dir, RUN_REPORTS), "report_id")


def load_identified_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned current-year providers with an ID, as one lazy plan to allow column pruning."""
    return cleaning.clean_providers(billing(spark, data_dir)).dropna(subset=KEY)


def load_current_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned current-year providers with an ID and label them against the watchlist."""
    watchlist = cleaning.clean_exclusions(exclusions(spark, data_dir))
    return labeling.label_providers(
        load_identified_providers(spark, data_dir), watchlist
    )


def create_prior_year_workspace(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Workspace:
    """Create a workspace containing the prior-year feature table."""
    workspace = create_workspace(spark, root)
    preparation.build_features(read_prior_providers(spark, data_dir), workspace)
    return workspace
