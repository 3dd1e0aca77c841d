"""Exact Jaccard similarity join on word shingles by prefix filtering (PPJoin+; Xiao et al., 2008).

With shingles sorted by ascending frequency, two similar sets must share a prefix shingle. Documents
are joined on those shingles; length, positional and suffix filters prune pairs that cannot meet the
threshold; and each remaining pair is verified once.

Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle width is a
single shingle. A null or blank text has an empty set and matches nothing. Rows with a null id are
dropped, rows with the same id count as one document, and other columns are ignored. Long texts are
never truncated, and empty input produces empty output.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from peerlens.llm.components import connected_components, flatten, relabel
from peerlens.llm.shingles import SIGNATURE_WORDS, build_ordered_shingles
from peerlens.llm.storage import settle
from peerlens.operators.lookup import LookupTable
from peerlens.operators.ordering import first_per_key

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.8
TILE_ROWS = 1024
SUFFIX_PIVOTS = 7
N_SALTS = 16


def find_similarity_groups(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    To avoid generating all pairs in a large group, identical sets are deduplicated first. Each
    document is then compared with one centre document per prefix shingle, which connects most
    groups at linear cost. Finally, all candidate pairs that still span different components are
    verified, so the components match those of the full join.
    """
    join = _PrefixJoin(docs, width, threshold)
    centre_pairs = join.verify(join.pairs_with_centres())
    initial_labels = connected_components(centre_pairs.filter("linked"))
    cross_pairs = join.verify(
        join.pairs_across(initial_labels).join(centre_pairs, ["a", "b"], "left_anti")
    )
    merged_labels = connected_components(
        relabel(
            relabel(cross_pairs.filter("linked"), initial_labels, "a"),
            initial_labels,
            "b",
        )
    )
    components = (
        initial_labels
        if merged_labels.isEmpty()
        else flatten(initial_labels.union(merged_labels))
    )
    return join.membership(components).withColumnRenamed(
        "representative", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep one row for the smallest id in each near-duplicate group, preserving all columns.

    Texts are shuffled only if there are too many dropped ids to broadcast or a retained id has
    duplicate rows. Even then, no single task receives all the rows for an id.
    """
    drop_flags = (
        find_similarity_groups(docs, width, threshold)
        .groupBy("doc_id")
        .agg(expr("any(doc_id != component_id) AS goes"), expr("count(*) AS n_rows"))
        .filter("goes OR n_rows > 1")
    )
    lookup = LookupTable(
        drop_flags.drop("n_rows"), ["doc_id"], any_repeated="any(NOT goes)"
    )
    keyed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS doc").dropna(
        subset="doc_id"
    )
    deduped = lookup.attach_to(keyed_docs).filter("goes IS NOT TRUE")
    if lookup.figures.any_repeated:
        deduped = first_per_key(
            deduped.withColumn("checksum", F.hash("doc.text")), "doc_id", "checksum"
        )
    return deduped.select("doc.*")


def find_similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = SIMILARITY_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs ``a < b`` of distinct sets with ``similarity``, and set membership.

    Membership maps each ``doc_id`` to the ``representative`` id used for its set in the pairs. The
    pair count is quadratic in a near-duplicate group's size; ``find_similarity_groups`` avoids this.
    """
    join = _PrefixJoin(docs, width, threshold)
    return (
        join.verify(join.pairs_across(None)).filter("linked").drop("linked"),
        join.membership(),
    )


class _PrefixJoin:
    """Prefix-filtered self-join over the ordered shingle sets of a corpus."""

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive and the threshold within (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        ordered_sets = build_ordered_shingles(docs, width, self._threshold)
        helper_cols = {
            "row": monotonically_increasing_id(),
            "salt": spark_partition_id() % N_SALTS,
        }
        self._all = settle(ordered_sets.withColumns(helper_cols))
        self._sets = settle(
            _select_representatives(self._all.dropna(subset="digest")).drop(
                *helper_cols
            )
        )

    def membership(self, components: DataFrame | None = None) -> DataFrame:
        """Map each row to the smallest id with the same set, or to that id's component if given."""
        docs = self._all.selectExpr("doc_id", "size AS n_shingles", "digest")
        representatives = self._sets.selectExpr("digest", "doc_id AS representative")
        if components is not None:
            representatives = relabel(representatives, components, "representative")
        singletons = docs.filter("digest IS NULL").withColumn(
            "representative", col("doc_id")
        )
        return (
            docs.join(representatives, "digest").unionByName(singletons).drop("digest")
        )

    def pairs_with_centres(self) -> DataFrame:
        """Pair each prefix shingle's documents with the one where it has the lowest position."""
        postings = self._postings(self._sets)
        centres = settle(
            postings.groupBy("shingle")
            .agg(expr("min(x) AS y"), expr("count(*) AS n"))
            .filter("n > 1")
        )
        return self._candidates(postings.join(centres, "shingle"))

    def pairs_across(self, components: DataFrame | None) -> DataFrame:
        """Return all candidate pairs whose documents are in different components.

        Within a posting list, members of the largest component are never compared with each other.
        The remaining comparisons are split into square tiles to spread skewed lists across tasks.
        """
        sets = self._sets.withColumn("component", col("doc_id"))
        if components is not None:
            sets = settle(
                relabel(self._with_prefix_only(sets), components, "component")
            )
        postings = self._postings(sets, "component")
        cross_component_shingles = settle(
            postings.groupBy("shingle", "component")
            .agg(expr("count(*) AS n"))
            .groupBy("shingle")
            .agg(expr("max(struct(n, component)) AS largest"), expr("sum(n) AS total"))
            .filter("largest.n < total")
            .selectExpr(
                "shingle",
                "largest.component AS main",
                f"total DIV {TILE_ROWS} + 1 AS n_rows",
                f"(total - largest.n) DIV {TILE_ROWS} + 1 AS n_columns",
            )
        )
        postings = settle(postings.join(cross_component_shingles, "shingle"))
        left = postings.selectExpr(
            "shingle",
            "pmod(hash(x.doc_id), n_rows) AS row",
            "explode(sequence(0, n_columns - 1)) AS column",
            "x",
            "nullif(component, main) AS x_component",
        )
        right = postings.filter("component != main").selectExpr(
            "shingle",
            "explode(sequence(0, n_rows - 1)) AS row",
            "pmod(hash(x.doc_id), n_columns) AS column",
            "x AS y",
            "component AS y_component",
        )
        tiles = left.join(right, ["shingle", "row", "column"])
        return self._candidates(
            tiles.filter("x_component IS NULL OR x_component < y_component")
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Verify distinct pairs, adding ``linked`` and ``similarity`` (valid only if linked)."""
        for side in "ab":
            sets = self._sets.selectExpr(
                f"doc_id AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            )
            pairs = pairs.join(sets, side)
        schema = "a long, b long, linked boolean, similarity double"
        return settle(
            pairs.mapInArrow(partial(_verify_candidates, self._threshold), schema)
        )

    def _with_prefix_only(self, sets: DataFrame) -> DataFrame:
        numer, denom = self._threshold.as_integer_ratio()
        min_overlap_sql = f"(size * {numer} + {denom - 1}) DIV {denom}"
        prefix_length_sql = f"int(size - {min_overlap_sql} + 1 - n_unique)"
        return sets.withColumn("shared", expr(f"slice(shared, 1, {prefix_length_sql})"))

    def _postings(self, sets: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per set and shared prefix shingle, with the filter inputs in ``x``."""
        prefixes = self._with_prefix_only(sets)
        exploded = prefixes.selectExpr("*", "posexplode(shared) AS (i, shingle)")
        posting_sql = (
            "struct(n_unique + i AS position, doc_id, size, n_unique, signature) AS x"
        )
        return exploded.selectExpr("shingle", posting_sql, *extra_cols)

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return the distinct pairs from postings ``x`` and ``y`` that could meet the threshold."""
        numer, denom = self._threshold.as_integer_ratio()
        min_unmatched_sql = " + ".join(
            ["x.n_unique + y.n_unique"]
            + [
                f"bit_count(x.signature[{i}] ^ y.signature[{i}])"
                for i in range(SIGNATURE_WORDS)
            ]
        )
        # Upper bounds on the overlap from the length, positional and parity signature filters.
        for bound_sql in (
            "least(x.size, y.size)",
            "least(x.size - x.position, y.size - y.position)",
            f"(x.size + y.size - ({min_unmatched_sql})) DIV 2",
        ):
            matches = matches.filter(
                f"({bound_sql}) * {numer + denom} >= (x.size + y.size) * {numer}"
            )
        pair_ids_sql = (
            "least(x.doc_id, y.doc_id) AS a",
            "greatest(x.doc_id, y.doc_id) AS b",
        )
        return matches.selectExpr(*pair_ids_sql).filter("a < b").distinct()


def _select_representatives(sets: DataFrame) -> DataFrame:
    """Deduplicate by digest, keeping one row with the smallest id.

    The aggregation excludes the shingles and runs per task, then per ``salt``, then globally. Sets
    are joined back on their stored ``row`` id, so heavily duplicated sets cause no skew.
    """
    salted = sets.groupBy("digest", "salt").agg(
        expr("min(struct(doc_id, row)) AS first")
    )
    representatives = salted.groupBy("digest").agg(expr("min(first).row AS row"))
    return sets.join(representatives.select("row"), "row", "left_semi")


def _verify_candidates(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numer, denom = threshold.as_integer_ratio()
    for batch in batches:
        size_sums = batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
        min_overlaps = -(-size_sums * numer // (numer + denom))
        sets = (
            (shared.values.to_numpy() for shared in batch[f"{side}_shared"])
            for side in "ab"
        )
        overlaps = np.fromiter(
            map(_count_overlap, *sets, min_overlaps), np.int64, len(batch)
        )
        results = {
            "linked": overlaps >= min_overlaps,
            "similarity": overlaps / (size_sums - overlaps),
        }
        yield pa.record_batch({"a": batch["a"], "b": batch["b"]} | results)


def _count_overlap(x: np.ndarray, y: np.ndarray, needed: int) -> int:
    """Count the overlap of two ascending sets, or return 0 if the suffix filter prunes the pair.

    The filter partitions both sets at pivots from ``x``. Only corresponding partitions can overlap.
    """
    x_bounds = np.arange(SUFFIX_PIVOTS + 2) * len(x) // (SUFFIX_PIVOTS + 1)
    y_bounds = np.append(np.searchsorted(y, x[x_bounds[:-1]]), len(y))
    if np.minimum(np.diff(x_bounds), np.diff(y_bounds)).sum() < needed:
        return 0
    return np.count_nonzero(y.take(np.searchsorted(y, x), mode="clip") == x)
