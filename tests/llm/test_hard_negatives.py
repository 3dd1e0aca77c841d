"""Tests for hard negative mining: brute-force parity, Hilbert curve ordering and block pruning."""

from itertools import product

import numpy as np
import pytest

from peerlens.llm import hard_negatives, queries, queries_sql
from peerlens.llm.candidate_blocks import CandidateBlocks
from peerlens.llm.hard_negatives import mine_hard_negatives
from peerlens.llm.hilbert import curve_keys
from peerlens.runtime import create_small_df
from tests.helpers import assert_same_rows, data_dir, run_sql
from tests.llm.helpers import with_conflicting_columns


def make_embeddings_df(spark, rows):
    schema = "vec_id long, label int, embedding array<double>"
    return with_conflicting_columns(create_small_df(spark, rows, schema).repartition(3))


def brute_force_hard_negatives(rows, anchors):
    rows = {
        i: (label, [int(np.floor(256 * x)) for x in vector])
        for i, label, vector in rows
    }
    for anchor in anchors:
        anchor_label, anchor_vector = rows[anchor]
        candidate_ids = (i for i in rows if i != anchor)
        ranked = sorted(
            (-sum(map(int.__mul__, anchor_vector, rows[i][1])), i)
            for i in candidate_ids
        )
        for pos_score, positive_id in [
            (-sort_key, i) for sort_key, i in ranked if rows[i][0] == anchor_label
        ][:5]:
            negatives = (
                (-sort_key, i) for sort_key, i in ranked if rows[i][0] != anchor_label
            )
            eligible = [
                (score, i)
                for score, i in negatives
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (neg_score, negative_id) in enumerate(eligible[:3], 1):
                yield anchor, positive_id, rank, negative_id, pos_score, neg_score


@pytest.mark.parametrize(("width", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(width, bits):
    cells = np.array(list(product(range(2**bits), repeat=width)))
    keys = list(map(bytes, curve_keys(cells, bits).tolist()))
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_matches_brute_force_with_ties_duplicates_and_invalid_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TASK", 64)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, (900, 4)) / 256
    vectors[rng.random(900) < 1 / 3] = vectors[0]
    vectors[300:340] = rng.integers(2**28, 2**29, (40, 4)) / 256
    rows = list(zip(range(-5, 895), rng.integers(0, 3, 900).tolist(), vectors.tolist()))
    rows += [
        (900, 7, [1.0] * 4),
        (905, 8, [1.0]),
        (906, 8, [-1.0]),
        (910, 0, []),
        (915, 1, [0.01]),
    ]
    invalid_vectors = [None, [1.0, None], [np.nan], [np.inf], [1e300], [1e10]]
    edge_case_rows = [
        *((920, 0, v) for v in invalid_vectors),
        (925, None, [1.0]),
        (None, 0, [1.0]),
        *rows[:50],
    ]
    embeddings_df = make_embeddings_df(spark, rows + edge_case_rows)
    CandidateBlocks.write(embeddings_df, str(tmp_path / "a b"), block_rows=16)
    candidates = CandidateBlocks.open(spark, str(tmp_path / "a b"))
    actual = mine_hard_negatives(candidates, embeddings_df.filter("vec_id % 5 = 0"))
    expected = sorted(
        brute_force_hard_negatives(rows, [row[0] for row in rows if row[0] % 5 == 0])
    )
    assert sorted(actual.collect()) == expected and len(expected) > 2000


def test_bounds_prune_most_blocks_for_clustered_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 16))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[np.arange(8000) % 20] + rng.normal(0, 0.01, (8000, 16))
    rows = list(zip(range(8000), rng.integers(0, 4, 8000).tolist(), vectors.tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    blocks_read = spark.sparkContext.accumulator(0)
    candidates = CandidateBlocks.write(embeddings_df, str(tmp_path), block_rows=20)
    actual = mine_hard_negatives(
        candidates, embeddings_df.filter("vec_id % 1000 = 0"), blocks_read=blocks_read
    )
    assert (
        sorted(actual.collect())
        == sorted(brute_force_hard_negatives(rows, range(0, 8000, 1000)))
        != []
    )
    assert 0 < blocks_read.value < 0.35 * 2 * 400


def test_empty_table_returns_no_negatives(spark, tmp_path):
    candidates = CandidateBlocks.write(make_embeddings_df(spark, []), str(tmp_path))
    for anchors in ([], [(0, 0, [1.0, 2.0])]):
        assert (
            mine_hard_negatives(
                candidates, make_embeddings_df(spark, anchors)
            ).collect()
            == []
        )


def test_query_matches_reference_sql(spark):
    expected = run_sql(queries_sql.HARD_NEGATIVES, data_dir("sf0.1"))
    assert_same_rows(queries.hard_negatives(spark, data_dir("sf0.1")), expected)
