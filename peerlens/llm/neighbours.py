"""Approximate nearest neighbour search over an index of randomly rotated one-bit codes.

Each query tracks a search radius (the ``reach`` column): the exact distance to its current k-th
nearest neighbour. Blocks whose bounding ball is outside this radius are pruned without being read.
In the rest, distances are estimated from the codes, and original vectors are fetched only for
candidates that the error bound cannot rule out.

Each batch of queries from neighbouring cells first scans the shard containing those cells, then
the other shards in rounds of increasing size, each using the radius from all earlier rounds.
Reranking per query thus grows logarithmically with index size. The index is neither shuffled nor
broadcast.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from peerlens.llm import storage
from peerlens.llm.code_index import CodeIndex, Shard, select_valid_vectors
from peerlens.llm.vectors import vectors_to_matrix
from peerlens.operators.ordering import with_row_index
from peerlens.runtime import checkpoint, create_small_df

N_NEIGHBOURS = 10
# Error bound in standard deviations. About 1 in 200 true neighbours is incorrectly pruned.
CONFIDENCE = 2.5
QUERIES_PER_TASK = 2048
MAX_SHARDS_PER_TASK = 8
WAVE_GROWTH = 16

_ROUNDING_FACTOR = 1 + 1e-9
_VALUES_PER_STEP = 2**20
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def search(
    index: CodeIndex,
    queries: DataFrame,
    k: int = N_NEIGHBOURS,
    confidence: float = CONFIDENCE,
    queries_per_task: int = QUERIES_PER_TASK,
    estimated: Accumulator | None = None,
    reranked: Accumulator | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact Euclidean distance, and ties go to the smaller id. Queries are validated
    like indexed rows and searched against all vectors of the same dimension, excluding their own
    id. With too few candidates, as in an empty index, a query returns fewer rows or none. The
    optional ``estimated`` and ``reranked`` accumulators count approximate and exact comparisons.
    """
    spark = queries.sparkSession
    n_shards = len(index.shards)
    top_k_df = _rank_top_k(create_small_df(spark, [], _NEIGHBOUR_SCHEMA), k)
    queries = checkpoint(
        select_valid_vectors(queries).distinct().withColumn("cell", index.cell())
    )
    queries, n_queries = with_row_index(queries, ["dimension", "cell", "id"], "place")
    queries = queries.selectExpr(
        "* EXCEPT (place)", f"int(place DIV {queries_per_task}) AS batch"
    )
    n_batches = n_queries // queries_per_task + 1
    scan = _IndexScan(index, k, confidence, estimated, reranked)
    offsets = range(min(n_shards, 1))
    while offsets:
        radii_df = top_k_df.filter(f"rank = {k}").selectExpr(
            "query_id AS id", "score AS reach"
        )
        candidates_df = scan.run(
            queries.join(radii_df, "id", "left"), n_batches, offsets
        )
        top_k_df = storage.settle(
            _rank_top_k(top_k_df.drop("rank").union(candidates_df), k)
        )
        offsets = range(offsets.stop, min(offsets.stop * WAVE_GROWTH, n_shards))
    return top_k_df


def _rank_top_k(df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


@dataclass(frozen=True)
class _IndexScan:
    index: CodeIndex
    k: int
    confidence: float
    estimated: Accumulator | None
    reranked: Accumulator | None

    def run(self, queries: DataFrame, n_batches: int, offsets: range) -> DataFrame:
        """Scan the shards at ``offsets`` from each batch's starting shard, split across tasks."""
        cores = queries.sparkSession.sparkContext.defaultParallelism
        n_splits = math.ceil(
            max(
                len(offsets) / MAX_SHARDS_PER_TASK, min(len(offsets), cores / n_batches)
            )
        )
        tiles = f"explode(sequence(batch * {n_splits}, batch * {n_splits} + {n_splits - 1})) AS tile"

        def scan_split(batch: pa.Table) -> pa.Table:
            split = offsets[batch["tile"][0].as_py() % n_splits :: n_splits]
            dims = batch["dimension"]
            dim_groups = (
                batch.filter(dims.to_numpy() == dim) for dim in np.unique(dims)
            )
            return pa.concat_tables(self._visit(group, split) for group in dim_groups)

        queries = queries.selectExpr("*", tiles).repartitionById(
            n_batches * n_splits, "tile"
        )
        return queries.groupBy("tile").applyInArrow(scan_split, _NEIGHBOUR_SCHEMA)

    def _visit(self, queries: pa.Table, offsets: range) -> pa.Table:
        index = self.index
        top_k = _TopKNeighbours(queries, self.k, self.confidence)
        median_cell = [queries["dimension"][0].as_py(), int(np.median(queries["cell"]))]
        start = min(bisect_left(index.last_cells, median_cell), len(index.shards) - 1)
        for shard in (
            index.shards[(start + offset) % len(index.shards)] for offset in offsets
        ):
            with (
                storage.open_seekable(index.path("codes", shard)) as codes_file,
                storage.open_seekable(index.path("vectors", shard)) as vectors_file,
            ):
                top_k.visit(Shard(codes_file, vectors_file, index.seed))
        for counter, n in (self.estimated, top_k.n_estimated), (
            self.reranked,
            top_k.n_exact,
        ):
            if counter is not None:
                counter.add(n)
        return top_k.found()


class _TopKNeighbours:
    """Tracks the search radius and task-local top-k neighbours of queries of the same dimension."""

    def __init__(self, queries: pa.Table, k: int, confidence: float):
        self._k = k
        self._confidence = confidence
        self._query_ids = queries["id"].to_numpy()
        self._points = vectors_to_matrix(
            queries["vector"], queries["dimension"][0].as_py()
        )
        self._reach = queries["reach"].fill_null(np.inf).to_numpy().copy()
        self._held = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        self.n_estimated = self.n_exact = 0

    def visit(self, shard: Shard) -> None:
        """Scan a shard, starting with each query's closest block to shrink search radii early."""
        dim = self._points.shape[1]
        blocks = [
            block for block, (centre, _) in enumerate(shard.balls) if len(centre) == dim
        ]
        if not blocks:
            return
        dists = np.array(
            [np.linalg.norm(self._points - shard.balls[b][0], axis=1) for b in blocks]
        )
        for i in np.argsort((dists - dists.min(axis=0)).min(axis=1), kind="stable"):
            radius = shard.balls[blocks[i]][1]
            if len(
                active_idx := np.flatnonzero(
                    dists[i] <= (self._reach + radius) * _ROUNDING_FACTOR
                )
            ):
                self._offer(shard, blocks[i], active_idx)

    def found(self) -> pa.Table:
        ids, scores, query_idx = self._held
        return pa.table(
            {"query_id": self._query_ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _offer(self, shard: Shard, block: int, active_idx: np.ndarray) -> None:
        """Rerank pairs with a lower bound within the search radius and block's k-th upper bound."""
        codes, ids, duplicate_ranks = shard.coded(block)
        estimates, margins = codes.estimate(self._points[active_idx])
        margins *= self._confidence
        # Only the first k duplicates of a vector can qualify, plus one to replace a self-match.
        is_eligible = (self._query_ids[active_idx, None] != ids) & (
            duplicate_ranks <= self._k
        )
        limits = self._reach[active_idx] ** 2
        if len(ids) > self._k:
            upper_bounds = np.where(is_eligible, estimates + margins, np.inf)
            upper_bounds.partition(self._k - 1)
            limits = np.minimum(limits, upper_bounds[:, self._k - 1].clip(0))
        query_pos, rows = np.nonzero(
            is_eligible & (estimates - margins <= limits[:, None] * _ROUNDING_FACTOR)
        )
        self.n_estimated, self.n_exact = (
            self.n_estimated + is_eligible.size,
            self.n_exact + len(rows),
        )
        if not len(rows):
            return
        unique_rows, inverse = np.unique_inverse(rows)
        vectors = shard.originals(block, unique_rows)
        query_idx = active_idx[query_pos]
        n_chunks = len(rows) * vectors.shape[1] // _VALUES_PER_STEP + 1
        for pairs in np.array_split(np.arange(len(rows)), n_chunks):
            scores = np.linalg.norm(
                vectors[inverse[pairs]] - self._points[query_idx[pairs]], axis=1
            )
            self._keep(ids[rows[pairs]], scores, query_idx[pairs])

    def _keep(self, ids: np.ndarray, scores: np.ndarray, query_idx: np.ndarray) -> None:
        new = (
            values[scores <= self._reach[query_idx]]
            for values in (ids, scores, query_idx)
        )
        merged = [np.concatenate(pair) for pair in zip(self._held, new)]
        order = np.lexsort(merged)
        ids, scores, query_idx = (values[order] for values in merged)
        ranks = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) + 1
        self._reach[query_idx[ranks == self._k]] = scores[ranks == self._k]
        self._held = tuple(
            values[ranks <= self._k] for values in (ids, scores, query_idx)
        )
