"""Storage layout for the tables, models and reports that jobs write."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from peerlens.sources.tables import read_table

PROVIDERS = "providers"
WATCHLIST = "watchlist"
LABELED = "labeled"
FEATURES = "features"


def scores_path(approach: str) -> str:
    return f"{approach}/scores"


def models_path(approach: str) -> str:
    return f"{approach}/models"


def report_path(approach: str) -> str:
    return f"reports/{approach}.json"


@dataclass(frozen=True)
class Workspace:
    """A root directory on any Spark-accessible storage. Jobs write only to fixed paths under it."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), f"{name} table")
