"""Publish versioned releases for analysts, keeping the scores and top-provider list consistent."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators.shortlists import LIST_LENGTH, top_by
from peerlens.schema import KEY, LABEL, SCORE
from peerlens.sources.versions import current_version, new_version


class Release(NamedTuple):
    scores: DataFrame
    top: DataFrame

    def with_ranks(self) -> DataFrame:
        """Return every provider's score and label, with ``risk_rank`` for those in the top list."""
        return self.scores.join(self.top.select(KEY, "risk_rank"), KEY, "left")


def select_top_providers(scores: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    return top_by(scores, SCORE, length)


def publish(
    scores_df: DataFrame,
    path: str,
    select_top: Callable[[DataFrame], DataFrame] = select_top_providers,
) -> None:
    """Atomically publish ``scores_df`` and its top-provider list as the current release.

    The list is computed from the written scores. On failure the previous release stays current,
    and publishing can be retried without cleanup.
    """
    spark = scores_df.sparkSession
    with new_version(spark, path) as version_dir:
        scores_df.select(KEY, SCORE, LABEL).write.parquet(f"{version_dir}/scores")
        select_top(spark.read.parquet(f"{version_dir}/scores")).write.parquet(
            f"{version_dir}/top"
        )


def read_current_release(spark: SparkSession, path: str) -> Release:
    """Read both tables of the current release as a snapshot unaffected by later releases."""
    version_dir = current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"Nothing has been published in {path}")
    return Release(
        *(spark.read.parquet(f"{version_dir}/{name}") for name in Release._fields)
    )
