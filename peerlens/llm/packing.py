"""Pack tokenised documents into training sequences with little padding.

A document is split only if it exceeds the sequence capacity. A linear program over the histogram
of piece lengths selects packing patterns, and pieces are ranked by length to fill their slots.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
)

from peerlens.llm import arrays
from peerlens.llm.cutting_stock import (
    MAX_PRICING_STEPS,
    MAX_SIZES,
    group_lengths,
    plan_patterns,
)
from peerlens.llm.tokenizing import END_ID, ID_DTYPE, Encoder
from peerlens.operators.ordering import with_row_index
from peerlens.runtime import checkpoint, create_small_df

SEQUENCE_CAPACITY = 2048
PAD_ID = 0
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = (
    "size int, first_rank long, end_rank long, first_sequence long, per_sequence long"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split into pieces every ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, a blob of little-endian
    unsigned 32-bit integers. Null or empty text encodes to just ``end_id``. Every row is encoded,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            starts = arrays.expand_ranges(0, n_pieces) * capacity
            piece_offsets = np.append(offsets[doc_idx] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": arrays.pack(token_ids, piece_offsets),
                }
            )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return texts_df.mapInArrow(
        arrays.with_memory_release(tokenize_and_split), _PIECE_SCHEMA
    )


def assign_to_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    max_sizes: int | None = MAX_SIZES,
    max_pricing_steps: int | None = MAX_PRICING_STEPS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Other columns are preserved. Length ties are broken by ``doc_id`` and ``start``, so the layout
    is independent of partitioning, and pieces with a heavily skewed length are spread across
    many tasks. Empty input returns an empty DataFrame.

    ``max_sizes`` and ``max_pricing_steps`` trade a little padding for faster planning. If both are
    None, lengths are not bucketed and column generation runs until the linear program is solved.
    """
    columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    piece = struct(*(pieces[f"`{name}`"] for name in columns)).alias("piece")
    pieces = checkpoint(
        pieces.select(monotonically_increasing_id().alias("piece_id"), piece)
    )
    lengths_df = pieces.select(
        "piece.length", "piece.doc_id", "piece.start", "piece_id"
    )
    histogram = (
        lengths_df.groupBy("length").count().orderBy(desc("length")).take(capacity)
    )
    if histogram and histogram[0].length > capacity:
        raise ValueError(
            f"A piece of {histogram[0].length} ids exceeds the capacity {capacity}"
        )
    sizes, demands = group_lengths(
        *np.array(histogram[::-1], np.int64).reshape(-1, 2).T, max_sizes
    )
    slots = _compute_slot_ranges(
        sizes, plan_patterns(sizes, demands, capacity, max_pricing_steps)
    )

    size_by_length = np.append(sizes, capacity)[
        np.searchsorted(sizes, np.arange(capacity + 1))
    ]
    size = expr(f"array({', '.join(map(str, size_by_length))})[length]")
    ranked_df, _ = with_row_index(lengths_df, lengths_df.columns, "rank")
    # Safe to broadcast: there are at most three patterns per size, which bounds this table.
    slots = broadcast(create_small_df(pieces.sparkSession, slots, _SLOT_SCHEMA))
    join_condition = (size == col("size")) & expr(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    layout_df = (
        ranked_df.join(slots, join_condition)
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
    )
    return pieces.join(layout_df, "piece_id").select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = PAD_ID
) -> DataFrame:
    """Return one row per sequence with its pieces' ``doc_ids``, ``lengths`` and padded ``ids``."""
    pad_hex = np.array([pad_id], ID_DTYPE).tobytes().hex()
    concat_ids = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, length, doc_id, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            f"rpad({concat_ids}, {capacity * ID_DTYPE.itemsize}, X'{pad_hex}') AS ids",
        )
    )


def _compute_slot_ranges(
    sizes: np.ndarray, plan: list[tuple[np.ndarray, int]]
) -> list[tuple]:
    """Return the range of piece ranks and the first sequence id for each size and pattern."""
    first_sequences = arrays.lengths_to_offsets(
        [n_sequences for _, n_sequences in plan]
    ).tolist()
    slots, rank = [], 0
    for size_idx, size in enumerate(sizes.tolist()):
        for (pattern, n_sequences), first_sequence in zip(plan, first_sequences):
            if per_sequence := int(pattern[size_idx]):
                end_rank = rank + n_sequences * per_sequence
                slots.append((size, rank, end_rank, first_sequence, per_sequence))
                rank = end_rank
    return slots
