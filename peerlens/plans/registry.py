"""Versioned provider registry, maintained across years.

Each merge writes a new version alongside the previous ones, and readers use the latest committed
version. An interrupted merge therefore leaves the table unchanged.
"""

from pyspark.sql import DataFrame
from peerlens.plans.workspace import Workspace
from peerlens.sources.tables import write_table
from peerlens.sources.versions import current_version

REGISTRY = "registry"


def read_registry(workspace: Workspace) -> DataFrame:
    return workspace.read(REGISTRY)
