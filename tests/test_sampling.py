"""Tests for train/test splits, cross-validation folds, bagging and categorical encoding."""

import math
from itertools import combinations

import numpy as np
import pytest

from peerlens.operators import encoding, sampling
from peerlens.runtime import create_small_df
from tests.helpers import to_pandas


def make_population_df(spark, n, n_pos):
    return spark.range(n).selectExpr("id AS provider_id", f"int(id < {n_pos}) AS label")


def with_split(df, **options):
    return to_pandas(
        df.withColumn("split", sampling.split_column(df, **options)), "provider_id"
    )


@pytest.mark.parametrize(
    ("n", "n_pos"), [(0, 0), (1, 1), (15, 0), (23, 2), (100_003, 187)]
)
def test_splits_and_folds_have_exact_counts(spark, n, n_pos):
    df = make_population_df(spark, n, n_pos)
    assignment_cols = {
        "split": sampling.split_column(df),
        "fold": sampling.fold_column(df),
    }
    result = to_pandas(df.withColumns(assignment_cols))
    test = result[result.split == "test"]
    assert len(test) == math.ceil(n / 5)
    assert abs(test.label.sum() - n_pos * len(test) / max(n, 1)) <= 0.5
    for subset in (result, result[result.label == 0], result[result.label == 1]):
        assert np.ptp(np.bincount(subset.fold, minlength=3)) <= 1


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_population_df(spark, 5000, 50)
    baseline = with_split(df)
    assert baseline.equals(with_split(df.repartition(7)))
    assert 0.25 < (baseline.split != with_split(df, seed=1).split).mean() < 0.4
    assert abs(baseline[baseline.split == "test"].provider_id.mean() - 2500) < 200


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        sampling.split_column(
            spark.range(50).selectExpr("7L AS provider_id", "0 AS label")
        )


def test_bags_have_exact_sizes_and_are_sampled_uniformly_and_independently(spark):
    df = make_population_df(spark, 4010, 10)
    result = to_pandas(sampling.build_balanced_bags(df), "bag", "provider_id")
    assert not result.duplicated().any()
    assert result.groupby(["label", "bag"]).size().tolist() == [200] * 100 + [10] * 100
    negatives = result[result.label == 0]
    ids_by_bag = negatives.groupby("bag").provider_id.agg(set)
    assert np.mean(
        [len(a & b) for a, b in combinations(ids_by_bag, 2)]
    ) == pytest.approx(10, abs=0.3)
    assert negatives.provider_id.mean() == pytest.approx(2010, abs=40)

    fewer_bags = to_pandas(
        sampling.build_balanced_bags(df.repartition(3), n_bags=20), "bag", "provider_id"
    )
    assert fewer_bags.equals(result[result.bag < 20])


def test_sampling_returns_all_rows_when_sample_size_exceeds_population(spark):
    df = make_population_df(spark, 40, 3)
    assert sampling.build_balanced_bags(df, n_bags=5).count() == 200
    assert sampling.sample_rows(df, 3000).count() == 40


@pytest.mark.parametrize("per_task", [1, 1000])
def test_category_codes_follow_code_point_order_and_flag_unseen_values(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES_PER_TASK", per_task)
    records = [("NY", "b"), ("CA", "É"), ("", "B"), (None, "b")]
    vocabulary = encoding.build_category_vocabulary(
        create_small_df(spark, records, "s string, k string"), "sk"
    )
    assert sorted(vocabulary.collect()) == [
        *(("k", "B", 0), ("k", "b", 1), ("k", "É", 2)),
        *(("s", "CA", 0), ("s", "NY", 1), ("s", "nan", 2)),
    ]
    df = create_small_df(spark, [("NY",), ("TX",), ("",)], "s string")
    encoded_df = encoding.with_category_codes(
        df, encoding.vocabulary_lookup(vocabulary), ["s"]
    )
    assert dict(encoded_df.collect()) == {"NY": 1, "TX": -1, "": 2}


def test_target_encoding_uses_out_of_fold_labels(spark):
    rng = np.random.default_rng(0)
    states = ["lone", *rng.choice(["a", "b", "nan", "", None], 59)]
    records = [(i, s, int(rng.random() < 0.3), i % 3) for i, s in enumerate(states)]
    df = create_small_df(
        spark, records, "provider_id long, state string, label int, fold int"
    )
    encoder = encoding.TargetEncoder(
        encoding.fit_target_encoding(df, ["state"], 3), ["state"]
    )
    result = to_pandas(encoder.out_of_fold(df)).fillna({"state": ""})
    assert len(result) == len(records)
    for row in result.itertuples():
        out_of_fold = result[result.fold != row.fold]
        labels = out_of_fold[out_of_fold.state == row.state].label
        assert row.state_rate == pytest.approx(
            (labels.sum() + out_of_fold.label.mean()) / (len(labels) + 1)
        )

    inference_rates = dict(
        encoder.unseen(
            create_small_df(spark, [("new",), ("lone",)], "state string")
        ).collect()
    )
    prior = result.label.mean()
    assert inference_rates == pytest.approx(
        {"new": prior, "lone": (records[0][2] + prior) / 2}
    )
