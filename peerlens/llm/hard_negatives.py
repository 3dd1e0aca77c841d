"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Both steps run a top-k search within a score window: first for each anchor's positives, with an
unbounded window, then for each positive's negatives. Each task scans a few shards for a batch of
anchors that are close on the Hilbert curve. A block is read only if its score bounds overlap a
window, whose lower bound rises as results accumulate. Results are exact. Only each task's top-k
rows are shuffled, never the candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from peerlens.llm import arrays, storage
from peerlens.llm.candidate_blocks import (
    CandidateBlocks,
    score_bounds,
    select_valid_embeddings,
)
from peerlens.llm.vectors import vectors_to_matrix
from peerlens.operators.ordering import with_row_index
from peerlens.runtime import checkpoint

N_POSITIVES = 5
N_NEGATIVES = 3
# A negative's score as a percentage of its positive's: high enough to be hard, too low to match.
SCORE_WINDOW_PERCENT = (50, 95)
ANCHORS_PER_TASK = 512
MAX_SHARDS_PER_TASK = 8

_NONE, _HIGHEST = -(2**63), 2**63 - 1


def mine_hard_negatives(
    candidates: CandidateBlocks,
    anchors: DataFrame,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    window_percent: tuple[int, int] = SCORE_WINDOW_PERCENT,
    blocks_read: Accumulator | None = None,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``negative_id`` triplets with ``rank`` and scores.

    A score is the integer inner product with the anchor. Rows are ranked by descending score, then
    ascending id. An anchor's positives are the top rows with the same label and a different id.
    Each positive's negatives are the top rows with a different label and a score inside the window
    (inclusive). A positive with a score below zero has an empty window.

    Anchors (``vec_id``, ``label``, ``embedding``) are preprocessed like the candidates. Rows with a
    null in any of these columns, a null or non-finite component, or a squared norm that overflows a
    long are dropped. Duplicate rows count once, shorter vectors are zero-padded and other columns
    are ignored. Inputs with too few rows, including empty tables, yield fewer results or none.
    ``blocks_read``, if given, counts the blocks that tasks read.
    """
    anchors = select_valid_embeddings(anchors, candidates.scale).distinct()
    keyed_anchors = checkpoint(anchors.withColumn("key", candidates.curve_key()))
    anchors, n_anchors = with_row_index(
        keyed_anchors, ["key", *anchors.columns], "anchor"
    )

    def search_top_k(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        return _TopKSearch(candidates, k, same_label, blocks_read).run(
            queries.drop("key"), n_anchors
        )

    unbounded_sql = f"array({_NONE + 1}L) AS floors", f"array({_HIGHEST}L) AS ceilings"
    positives = (
        search_top_k(
            anchors.selectExpr("*", *unbounded_sql), n_positives, same_label=True
        )
        .groupBy("anchor")
        .agg(
            expr("sort_array(collect_list(struct(rank, found_id, score))) AS positives")
        )
    )
    bound_sql = "transform(positives, p -> bigint({}(CAST(p.score AS decimal(19)) * {} / 100)))".format
    min_pct, max_pct = window_percent
    windows_sql = (
        f"{bound_sql('ceil', min_pct)} AS floors",
        f"{bound_sql('floor', max_pct)} AS ceilings",
    )
    queries = checkpoint(
        anchors.join(positives, "anchor").selectExpr("*", *windows_sql)
    )
    return (
        search_top_k(queries.drop("positives"), n_negatives, same_label=False)
        .join(queries.select("anchor", "vec_id", "positives"), "anchor")
        .selectExpr(
            "vec_id AS anchor_id",
            "positives[window].found_id AS positive_id",
            "rank",
            "found_id AS negative_id",
            "positives[window].score AS positive_score",
            "score AS negative_score",
        )
    )


@dataclass(frozen=True)
class _TopKSearch:
    """Top-k search per score window, over rows whose label matches or differs from the anchor's."""

    candidates: CandidateBlocks
    k: int
    same_label: bool
    blocks_read: Accumulator | None

    def run(self, anchors: DataFrame, n_anchors: int) -> DataFrame:
        """Group shards round-robin and run one task per anchor batch and shard group."""
        n_batches = n_anchors // ANCHORS_PER_TASK + 1
        n_shards = len(self.candidates.shards) or 1
        cores = anchors.sparkSession.sparkContext.defaultParallelism
        n_groups = math.ceil(
            max(n_shards / MAX_SHARDS_PER_TASK, min(n_shards, cores / n_batches))
        )
        first_tile_sql = f"int(anchor DIV {ANCHORS_PER_TASK}) * {n_groups}"
        rank_window = Window.partitionBy("anchor", "window").orderBy(
            desc("score"), "found_id"
        )
        return (
            anchors.selectExpr(
                "*",
                f"explode(sequence({first_tile_sql}, {first_tile_sql} + {n_groups - 1})) AS tile",
            )
            .repartitionById(n_batches * n_groups, "tile")
            .groupBy("tile")
            .applyInArrow(
                lambda batch: self._in_lane(batch, n_groups),
                "anchor long, window int, found_id long, score long",
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= self.k)
        )

    def _in_lane(self, anchors: pa.Table, n_groups: int) -> pa.Table:
        windows = _ScoreWindows(anchors, self.candidates.width, self.k, self.same_label)
        for shard in self.candidates.shards[
            anchors["tile"][0].as_py() % n_groups :: n_groups
        ]:
            zone_maps = self.candidates.zone_maps(shard)
            lower, upper = score_bounds(windows.vectors, zone_maps)
            with storage.open_seekable(self.candidates.path("blocks", shard)) as file:
                blocks = pq.ParquetFile(file)
                # Read each anchor's most promising blocks first, to raise the lower bounds early.
                for block in np.argsort(
                    (upper.max(axis=0) - upper).min(axis=1)
                ).tolist():
                    labels = zone_maps["labels"][block].values.to_numpy()
                    if len(
                        window_idx := windows.reached(
                            lower[block], upper[block], labels
                        )
                    ):
                        windows.offer(
                            blocks.read_row_group(block, use_threads=False), window_idx
                        )
                        if self.blocks_read is not None:
                            self.blocks_read.add(1)
        return windows.found()


class _ScoreWindows:
    """Tracks the running top-k rows in each score window for a batch of anchors."""

    def __init__(self, anchors: pa.Table, width: int, k: int, same_label: bool):
        self.vectors = vectors_to_matrix(anchors["vector"], width)
        self._same_label = same_label
        self._anchors, self._own_ids, self._labels = (
            anchors[name].to_numpy() for name in ("anchor", "vec_id", "label")
        )
        self._floors, self._ceilings = (
            pc.list_flatten(anchors[name]).to_numpy().copy()
            for name in ("floors", "ceilings")
        )
        window_counts = pc.list_value_length(anchors["floors"]).to_numpy()
        self._owners = np.arange(len(window_counts)).repeat(window_counts)
        self._numbers = arrays.expand_ranges(0, window_counts)
        self._scores, self._ids = np.full((2, len(self._owners), k), _NONE)

    def reached(
        self, lower: np.ndarray, upper: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return indices of windows compatible with a block's per-anchor bounds and its labels."""
        has_label = np.isin(self._labels, labels)
        is_eligible = (
            has_label if self._same_label else ~has_label | (len(labels) > 1)
        )[self._owners]
        overlaps = (upper[self._owners] >= self._floors) & (
            lower[self._owners] <= self._ceilings
        )
        return np.flatnonzero(is_eligible & overlaps & (self._floors <= self._ceilings))

    def offer(self, block: pa.Table, windows: np.ndarray) -> None:
        """Merge a block's rows, which must be sorted by id, into the given windows' top-k."""
        ids, (anchor_idx, inverse) = block["vec_id"].to_numpy(), np.unique_inverse(
            self._owners[windows]
        )
        scores = _exact_inner_products(
            self.vectors[anchor_idx],
            vectors_to_matrix(block["vector"], self.vectors.shape[1]),
        )
        label_matches = self._labels[anchor_idx, None] == block["label"].to_numpy()
        is_excluded = (label_matches != self._same_label) | (
            self._own_ids[anchor_idx, None] == ids
        )
        scores = np.where(is_excluded, _NONE, scores)[inverse]
        in_range = (scores >= self._floors[windows, None]) & (
            scores <= self._ceilings[windows, None]
        )
        has_hits = in_range.any(axis=1)
        windows = windows[has_hits]
        scores = np.where(in_range[has_hits], scores[has_hits], _NONE)

        rows = np.arange(len(windows))
        k = self._scores.shape[1]
        best_scores = [self._scores[windows]]
        best_ids = [self._ids[windows]]
        for _ in range(k):
            max_idx = scores.argmax(axis=1)
            best_scores.append(scores[rows, max_idx])
            best_ids.append(ids[max_idx])
            scores[rows, max_idx] = _NONE
        best_scores = np.column_stack(best_scores)
        best_ids = np.column_stack(best_ids)
        top_k_idx = np.lexsort((best_ids, ~best_scores))[:, :k]
        self._scores[windows] = np.take_along_axis(best_scores, top_k_idx, axis=1)
        self._ids[windows] = np.take_along_axis(best_ids, top_k_idx, axis=1)
        self._floors[windows] = np.maximum(
            self._floors[windows], self._scores[windows, -1]
        )

    def found(self) -> pa.Table:
        windows, ranks = np.nonzero(self._scores != _NONE)
        return pa.table(
            {
                "anchor": self._anchors[self._owners[windows]],
                "window": self._numbers[windows].astype(np.int32),
                "found_id": self._ids[windows, ranks],
                "score": self._scores[windows, ranks],
            }
        )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 when no rounding can occur."""
    if float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T
