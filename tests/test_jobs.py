"""End-to-end job tests on the smallest dataset: prepare, resume, train, score and report."""

import json
import shutil

import numpy as np
import pytest
from peerlens.models import boosting
from peerlens.models.search import Budget, ParamRange
from peerlens.plans import preparation, training
from peerlens.queries import inputs, peers_sql
from peerlens.queries.preparation import read_billing_csv
from peerlens.queries.training import score_uploads
from peerlens.sources.tables import write_table
from tests.helpers import assert_same_rows, data_dir, run_sql

SMALL_TREE_RANGES = {
    "n_trees": ParamRange(3, 3),
    "max_depth": ParamRange(2, 2),
    "learning_rate": ParamRange(0.3, 0.3),
}
WEIGHTED_BUDGET = Budget(boosting.SPACES, trials=1, patience=2).with_ranges(
    **SMALL_TREE_RANGES
)


@pytest.fixture(scope="module")
def raw():
    return inputs.raw_inputs(data_dir("sf0.001"))


@pytest.fixture(scope="module")
def featured(spark):
    return inputs.create_prior_year_workspace(spark, data_dir("sf0.001"))


def test_feature_table_has_57_features_and_no_watchlist_columns(featured):
    features_df = featured.read("features")
    assert len(features_df.columns) == 59
    string_columns = [name for name, dtype in features_df.dtypes if dtype == "string"]
    assert string_columns == ["state", "provider_type"]
    query_names = (
        "PROVIDER_MEASURES",
        "PEER_ZSCORES",
        "OUTLIER_SUMMARY",
        "PEER_PERCENTILES",
    )
    for query_name in query_names:
        expected = run_sql(getattr(peers_sql, query_name), data_dir("sf0.001"))
        assert_same_rows(features_df.select(*expected.column_names), expected)


def test_resume_reuses_completed_stages_and_recomputes_others(workspace, raw):
    def resume_and_get_actions(source):
        return [
            s.action
            for s in preparation.prepare(source, workspace, resume=True, n_stages=3)
        ]

    preparation.prepare(raw, workspace, n_stages=2)
    files_before = workspace.read("providers").inputFiles()
    write_table(workspace.read("providers").limit(5), workspace.path("labeled"))
    assert resume_and_get_actions(raw) == ["reused", "reused", "computed"]
    assert workspace.read("providers").inputFiles() == files_before
    assert (
        workspace.read("labeled").count()
        == workspace.read("providers").dropna().count()
    )
    assert (
        resume_and_get_actions(preparation.RawInputs(raw.billing, raw.exclusions, 50))
        == ["computed"] * 3
    )
