"""Resumable four-stage pipeline that builds the feature table from the two raw input files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from peerlens.models.features import build_provider_features
from peerlens.operators import audits, cleaning, labeling
from peerlens.plans.workspace import FEATURES, LABELED, PROVIDERS, WATCHLIST, Workspace
from peerlens.runtime import run_concurrently
from peerlens.schema import LABEL, WATCHLIST_KEY
from peerlens.sources import files
from peerlens.sources.raw import read_billing, read_exclusions
from peerlens.sources.tables import write_table
from peerlens.sources.versions import current_version

log = logging.getLogger(__name__)

Summary = dict[str, Any]

# Maps each stage to its output table, in pipeline order.
STAGE_TABLES = {
    "clean_providers": PROVIDERS,
    "clean_exclusions": WATCHLIST,
    "label_providers": LABELED,
    "build_features": FEATURES,
}
DROPPED_RECORDS = "quarantine/billing_records"
BROKEN_RECORDS = "quarantine/broken_records"
_COMPLETION_MARKER = "_finished.json"


@dataclass(frozen=True)
class RawInputs:
    """Raw input paths and read options. ``limit`` reads only the first N billing records, for trials.

    A CSV record with malformed quoting fails the run, unless ``recover`` is set to quarantine it.
    """

    billing: str
    exclusions: str
    limit: int | None = None
    recover: bool = False


class StageResult(NamedTuple):
    stage: str
    action: str
    summary: Summary


def clean_providers(billing_df: DataFrame, workspace: Workspace) -> Summary:
    return _write_stage(cleaning.clean_providers(billing_df), workspace, PROVIDERS)


def clean_exclusions(exclusions_df: DataFrame, workspace: Workspace) -> Summary:
    # The watchlist is deduplicated by ID, so a plain count equals the distinct count.
    id_count_expr = f"count({WATCHLIST_KEY}) AS n_distinct_ids"
    return _write_stage(
        cleaning.clean_exclusions(exclusions_df), workspace, WATCHLIST, id_count_expr
    )


def label_providers(workspace: Workspace) -> Summary:
    return _write_stage(
        labeling.label_providers(workspace.read(PROVIDERS), workspace.read(WATCHLIST)),
        workspace,
        LABELED,
        f"count_if({LABEL} = 1) AS n_positives",
        f"count_if({LABEL} = 0) AS n_negatives",
        f"avg({LABEL}) AS positive_share",
    )


def build_features(labeled_df: DataFrame, workspace: Workspace) -> Summary:
    return _write_stage(build_provider_features(labeled_df), workspace, FEATURES)


def quarantine_dropped_records(billing_df: DataFrame, workspace: Workspace) -> None:
    """Quarantine the billing records dropped by cleaning, with their raw fields and drop reason."""
    write_table(
        audits.find_dropped_billing_records(billing_df), workspace.path(DROPPED_RECORDS)
    )


def prepare(
    inputs: RawInputs,
    workspace: Workspace,
    resume: bool = False,
    n_stages: int = len(STAGE_TABLES),
) -> list[StageResult]:
    """Run the first ``n_stages`` stages. Both inputs are validated before anything is written.

    Each stage writes a completion marker with the input fingerprints. With ``resume``, a table is
    reused if its marker matches the current inputs. Incomplete tables have no marker and are rebuilt.
    """
    spark = workspace.spark
    paths = {"billing file": inputs.billing, "exclusion list": inputs.exclusions}
    files.require_paths(spark, paths)

    def get_quarantine_path(name: str) -> str | None:
        return workspace.path(f"{BROKEN_RECORDS}/{name}") if inputs.recover else None

    billing_df, exclusions_df, *fingerprints = run_concurrently(
        spark,
        lambda: read_billing(
            spark, inputs.billing, inputs.limit, get_quarantine_path("billing")
        ),
        lambda: read_exclusions(
            spark, inputs.exclusions, get_quarantine_path("exclusions")
        ),
        lambda: files.fingerprint_path(spark, inputs.billing),
        lambda: files.fingerprint_path(spark, inputs.exclusions),
    )
    input_signature = [*fingerprints, inputs.limit]

    def run_stage(stage: str, job: Callable[[], Summary]) -> StageResult:
        table_path = workspace.path(STAGE_TABLES[stage])
        version_dir = resume and current_version(spark, table_path)
        marker = version_dir and files.read_json(
            spark, f"{version_dir}/{_COMPLETION_MARKER}"
        )
        if marker and marker["source"] == input_signature:
            log.info("Keeping %s: %s", table_path, marker["summary"])
            return StageResult(stage, "reused", marker["summary"])
        summary = job()
        version_dir = current_version(spark, table_path)
        files.write_json(
            spark,
            f"{version_dir}/{_COMPLETION_MARKER}",
            {"source": input_signature, "summary": summary},
        )
        return StageResult(stage, "computed", summary)

    jobs = (
        lambda: clean_providers(billing_df, workspace),
        lambda: clean_exclusions(exclusions_df, workspace),
        lambda: label_providers(workspace),
        lambda: build_features(workspace.read(LABELED), workspace),
    )
    stages = [partial(run_stage, *stage) for stage in zip(STAGE_TABLES, jobs)][
        :n_stages
    ]
    return run_concurrently(spark, *stages[:2]) + [stage() for stage in stages[2:]]


def build_stage_report(
    results: Sequence[StageResult], workspace: Workspace
) -> DataFrame:
    """Report each stage's action, with row and positive counts computed from the stored tables."""
    report_dfs = []
    for stage_no, (stage, action, _) in enumerate(results, 1):
        stage_df = workspace.read(STAGE_TABLES[stage])
        positives_expr = (
            f"count_if({LABEL} = 1)" if LABEL in stage_df.columns else "bigint(NULL)"
        )
        report_dfs.append(
            stage_df.selectExpr(
                f"{stage_no} AS stage_no",
                f"'{stage}' AS stage",
                f"'{action}' AS action",
                "count(*) AS n_rows",
                f"{positives_expr} AS n_positives",
            )
        )
    return reduce(DataFrame.union, report_dfs)


def _write_stage(
    df: DataFrame, workspace: Workspace, table_name: str, *agg_exprs: str
) -> Summary:
    """Overwrite a stage's table and return its shape and any additional SQL aggregates."""
    version_dir = write_table(df, workspace.path(table_name))
    written_df = workspace.spark.read.schema(df.schema).parquet(version_dir)
    shape_exprs = "count(*) AS n_rows", f"{len(df.columns)} AS n_columns"
    summary = written_df.selectExpr(*shape_exprs, *agg_exprs).first().asDict()
    log.info("%s: %s", table_name, summary)
    return summary
