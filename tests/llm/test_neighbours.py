import math

import numpy as np
import pytest

from peerlens.llm import neighbours
from peerlens.llm.bit_codes import CodedBlock
from peerlens.llm.code_index import CodeIndex
from peerlens.llm.neighbours import search
from peerlens.runtime import new_scratch_path, create_small_df
from tests.helpers import to_pandas
from tests.llm.helpers import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "vec_id long, embedding array<float>")
    )


def build_index(embeddings_df, **index_options):
    return CodeIndex.write(
        embeddings_df, new_scratch_path(embeddings_df.sparkSession), **index_options
    )


def evaluate_search(spark, vectors, **index_options):
    """Query with every 50th vector and return recall and the fractions of pairs estimated and reranked."""
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = CodeIndex.open(spark, build_index(embeddings_df, **index_options).folder)
    counters = {
        name: spark.sparkContext.accumulator(0) for name in ("estimated", "reranked")
    }
    results = to_pandas(
        search(index, embeddings_df.where("vec_id % 50 = 0"), **counters),
        "query_id",
        "rank",
    )
    expected_ids = [
        np.linalg.norm(vectors - query, axis=1).argsort()[1:11]
        for query in vectors[::50]
    ]
    actual_ids = results.vec_id.to_numpy().reshape(len(expected_ids), 10)
    recall = np.mean([np.isin(*pair) for pair in zip(expected_ids, actual_ids)])
    return recall, *(
        counter.value / len(expected_ids) / len(vectors)
        for counter in counters.values()
    )


def test_distance_estimates_are_unbiased_and_consistent_with_error_bound():
    rng = np.random.default_rng(0)
    vectors, queries = (
        3 + rng.normal(size=(n, 100)) * np.arange(100) for n in (500, 40)
    )
    block = CodedBlock.of(vectors, seed=1)
    estimates, errors = block.estimate(queries)
    z_scores = (estimates - np.square(queries[:, None] - vectors).sum(axis=2)) / errors
    assert block.codes.shape == (500, 16)
    assert abs(z_scores.mean()) < 0.05 and 0.8 < z_scores.std() < 1.1


def test_recall_against_brute_force_over_several_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48)) + rng.normal(size=(10, 48)).repeat(
        300, axis=0
    )
    vectors[2000:] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, block_rows=200)
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    results = to_pandas(
        search(index, queries_df, queries_per_task=20), "query_id", "rank"
    )
    assert (
        len(index.centroids) > 3 and results["rank"].tolist() == list(range(1, 11)) * 60
    )

    distances = np.linalg.norm(vectors[::50, None] - vectors, axis=2)
    np.testing.assert_allclose(
        results.score, distances[results.query_id // 50, results.vec_id], 1e-14
    )
    distances[np.arange(60), np.arange(0, 3000, 50)] = np.inf
    expected_ids = distances.argsort(kind="stable")[:, :10]
    actual_ids = results.vec_id.to_numpy().reshape(60, 10)
    assert np.mean([np.isin(*pair) for pair in zip(expected_ids, actual_ids)]) >= 0.98
    assert actual_ids[40:].tolist() == expected_ids[40:].tolist()


@pytest.mark.parametrize(("n_rows", "most_reranked"), [(2000, 0.2), (30_000, 0.05)])
def test_reranks_few_vectors_even_on_unclustered_data(
    spark, monkeypatch, n_rows, most_reranked
):
    monkeypatch.setattr(neighbours, "WAVE_GROWTH", 3)
    vectors = np.random.default_rng(2).normal(size=(n_rows, 64))
    recall, _, reranked_fraction = evaluate_search(spark, vectors)
    assert recall >= 0.98 and reranked_fraction < most_reranked


def test_prunes_blocks_in_distant_cells(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(6000, 32))
        + 10 * rng.normal(size=(12, 32))[np.arange(6000) % 11]
    )
    recall, estimated_fraction, _ = evaluate_search(spark, vectors, block_rows=200)
    assert recall >= 0.98 and estimated_fraction < 0.6


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    valid_rows = [(1, [1, 0]), (2, [0, 1]), (2, [0, 1]), (3, [0, -1]), (4, [5, 5, 5])]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])]
    )
    index = build_index(embeddings_df)
    sqrt2 = math.sqrt(2)
    assert sorted(search(index, embeddings_df).collect()) == [
        *((1, 1, 2, sqrt2), (1, 2, 3, sqrt2)),
        *((2, 1, 1, sqrt2), (2, 2, 3, 2)),
        *((3, 1, 1, sqrt2), (3, 2, 2, 2)),
    ]
    assert search(index, embeddings_df.limit(0)).isEmpty()
    assert search(build_index(embeddings_df.limit(0)), embeddings_df).isEmpty()
