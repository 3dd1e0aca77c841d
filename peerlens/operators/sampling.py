"""Deterministic splits and samples.

Each random value is a hash of the row key, a seed and a salt. It is therefore stable across
repartitioning and task retries, and different salts give independent values. Keys are unique 64-bit
integers, on which the hash is one-to-one, so rows never collide.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from peerlens.schema import KEY, LABEL, SEED

TEST_FRACTION = 0.2
N_FOLDS = 3
_BITS_PER_PASS = 11

# Maps row counts per label to split sizes per label.
Quotas = Callable[[Mapping[int, int]], Mapping[int, list[int]]]


class LabelCounts(NamedTuple):
    positives: int
    negatives: int

    @classmethod
    def of(cls, rows: DataFrame) -> "LabelCounts":
        return cls(
            *rows.selectExpr(f"count_if({LABEL} = 1)", f"count_if({LABEL} = 0)").first()
        )

    @property
    def total(self) -> int:
        return self.positives + self.negatives

    def class_weight(self) -> Column:
        """Return weights that balance the classes: negatives / positives for positives, else 1."""
        return when(col(LABEL) == 1, self.negatives / max(self.positives, 1)).otherwise(
            1.0
        )

    def training_weight(self) -> Column:
        """Return the class weight, or 1 if there are no negatives, to avoid all-zero weights."""
        return self.class_weight() if self.negatives else lit(1.0)


def seeded_hash(seed: int, salt: str, *extra_cols: str) -> Column:
    """Return a uniform 64-bit hash of the seed, salt, ``extra_cols`` and row key."""
    return xxhash64(lit(f"{seed}:{salt}"), *extra_cols, KEY)


def held_back(rows: DataFrame, fraction: float, seed: int, salt: str) -> Column:
    """Flag exactly ``ceil(fraction * n)`` holdout rows, stratified by label using largest remainder."""

    def compute_split_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        n = sum(counts.values())
        n_holdout = math.ceil(Fraction(str(fraction)) * n)
        allocated = {label: size * n_holdout // n for label, size in counts.items()}
        labels_by_remainder = sorted(
            counts, key=lambda label: (-(counts[label] * n_holdout % n), label)
        )
        for label in labels_by_remainder[: n_holdout - sum(allocated.values())]:
            allocated[label] += 1
        return {
            label: [allocated[label], size - allocated[label]]
            for label, size in counts.items()
        }

    return (
        _assign_stratified_splits(rows, compute_split_sizes, seeded_hash(seed, salt))
        == 0
    )


def split_column(
    rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign each row to ``train`` or ``test`` using an exact stratified split."""
    return when(held_back(rows, test_fraction, seed, "split"), "test").otherwise(
        "train"
    )


def fold_column(rows: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Assign stratified folds whose sizes differ by at most one, both per label and overall."""

    def compute_fold_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        fold_sizes, n_assigned = {}, 0
        for label, size in sorted(counts.items()):
            offsets = ((fold - n_assigned) % n_folds for fold in range(n_folds))
            fold_sizes[label] = [
                len(range(offset, size, n_folds)) for offset in offsets
            ]
            n_assigned += size
        return fold_sizes

    return _assign_stratified_splits(
        rows, compute_fold_sizes, seeded_hash(seed, "fold")
    )


def draw_repeated_samples(
    rows: DataFrame,
    n_rows: int,
    n_samples: int,
    sample_size: int,
    seed: int,
    sample_col: str,
) -> DataFrame:
    """Draw independent samples of ``sample_size`` rows each (all, if fewer) without replacement.

    Returns one row per sample and selected row, with the sample ID in ``sample_col``. A sample's
    contents do not depend on how many samples are drawn.

    Each row is a candidate for each sample with a small probability, and each sample keeps its first
    candidates in hash order, so few surplus rows are shuffled. The oversampling margin is over ten
    standard deviations, which puts the probability of an undersized sample below 1e-22.
    """
    probability = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(n_rows, 1)
    sample_id = col(sample_col)
    if probability >= 1:
        candidates_df = rows.withColumn(
            sample_col, explode(sequence(lit(0), lit(n_samples - 1)))
        )
    else:
        # A row's first candidate sample ID is geometric, so one draw prunes most rows of a large table.
        first_id = floor(
            log(_bits_to_uniform(seeded_hash(seed, f"{sample_col}:first")))
            / math.log1p(-probability)
        )
        is_reselected = (
            _bits_to_uniform(seeded_hash(seed, f"{sample_col}:again", sample_col))
            < probability
        )
        candidates_df = (
            rows.withColumn("_first", first_id)
            .filter(col("_first") < n_samples)
            .withColumn(
                sample_col, expr(f"explode(sequence(int(_first), {n_samples - 1}))")
            )
            .filter((sample_id == col("_first")) | is_reselected)
            .drop("_first")
        )
    window = Window.partitionBy(sample_col).orderBy(
        seeded_hash(seed, f"{sample_col}:order", sample_col)
    )
    ranked_df = candidates_df.withColumn("_place", row_number().over(window))
    return ranked_df.filter(col("_place") <= sample_size).drop("_place")


def sample_rows(rows: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform random sample of ``sample_size`` rows, or all rows if there are fewer."""
    return draw_repeated_samples(
        rows, rows.count(), 1, sample_size, seed, "sample"
    ).drop("sample")


def bag_negatives(
    rows: DataFrame,
    counts: LabelCounts,
    n_bags: int,
    n_negatives: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample negative rows independently for each bag."""
    negatives_df = rows.filter(col(LABEL) == 0)
    return draw_repeated_samples(
        negatives_df, counts.negatives, n_bags, n_negatives, seed, "bag"
    )


def bag_positives(rows: DataFrame, bags: range) -> DataFrame:
    """Replicate every positive row into each bag."""
    bag_ids = sequence(lit(bags[0]), lit(bags[-1]))
    return rows.filter(col(LABEL) == 1).withColumn("bag", explode(bag_ids))


def build_balanced_bags(
    rows: DataFrame, n_bags: int = 100, n_negatives: int = 200, seed: int = SEED
) -> DataFrame:
    """Build undersampled training sets of all positives and ``n_negatives`` random negatives each."""
    negatives_df = bag_negatives(rows, LabelCounts.of(rows), n_bags, n_negatives, seed)
    return bag_positives(rows, range(n_bags)).unionByName(negatives_df)


def _bits_to_uniform(bits: Column) -> Column:
    """Convert 64 random bits to a uniform double in (0, 1]."""
    return (shiftrightunsigned(bits, 11) + 1) / float(2**53)


def _assign_stratified_splits(
    rows: DataFrame, compute_sizes: Quotas, row_hash: Column
) -> Column:
    """Return each row's split index, assigning each label's rows to splits in hash order.

    Split boundaries are found by counting hash prefixes, a few leading bits per pass. The result
    is a plain column expression, so the rows are neither sorted nor shuffled.
    """
    hashes_df = rows.select(LABEL, row_hash.alias("hash")).filter(f"{LABEL} IN (0, 1)")
    shift = 64 - _BITS_PER_PASS
    histogram = _prefix_counts(hashes_df, shift)
    counts = {label: sum(n for _, n in buckets) for label, buckets in histogram.items()}
    # Each unresolved boundary is (label, candidate buckets, row offset within those buckets).
    unresolved_boundaries = [
        (label, histogram[label], offset)
        for label, sizes in compute_sizes(counts).items()
        for offset in accumulate(sizes[:-1])
        if offset < counts[label]
    ]
    split_index = lit(0)
    while unresolved_boundaries:
        to_refine = []
        for label, buckets, offset in unresolved_boundaries:
            prefix, offset = _locate_position(buckets, offset)
            if offset:
                to_refine.append((label, prefix, offset))
            else:
                split_index += (
                    (col(LABEL) == label) & (row_hash >= prefix << shift)
                ).cast("int")
        if not to_refine:
            break
        if shift == 0:
            raise ValueError(f"Rows can only be dealt out exactly if {KEY} is unique.")
        prefix_filter = shiftright("hash", shift).isin(
            [prefix for _, prefix, _ in to_refine]
        )
        extra_bits = min(_BITS_PER_PASS, shift)
        shift -= extra_bits
        histogram = _prefix_counts(hashes_df.filter(prefix_filter), shift)
        unresolved_boundaries = [
            (
                label,
                [
                    bucket
                    for bucket in histogram[label]
                    if bucket[0] >> extra_bits == prefix
                ],
                offset,
            )
            for label, prefix, offset in to_refine
        ]
    return split_index


def _prefix_counts(
    hashes_df: DataFrame, shift: int
) -> dict[int, list[tuple[int, int]]]:
    """Collect sorted (hash prefix, count) pairs per label, at most 2,048 per boundary."""
    histogram: dict[int, list[tuple[int, int]]] = {}
    buckets = hashes_df.groupBy(LABEL, shiftright("hash", shift)).count().collect()
    for label, prefix, n in sorted(buckets):
        histogram.setdefault(label, []).append((prefix, n))
    return histogram


def _locate_position(buckets: list[tuple[int, int]], position: int) -> tuple[int, int]:
    """Return the prefix of the bucket containing a 0-based position, and the offset within it."""
    for prefix, n in buckets:
        if position < n:
            return prefix, position
        position -= n
    raise ValueError("The rows changed while they were being dealt out.")
