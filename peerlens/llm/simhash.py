"""Spark expressions for SimHash over sliding word windows and multi-index Hamming search.

Only integer arithmetic is used, which Spark compiles into a single loop over a text's positions.
"""

from collections.abc import Sequence
from itertools import batched, combinations

from pyspark.sql import DataFrame

N_BLOCKS = 4
BLOCK_BITS = 64 // N_BLOCKS
MAX_WINDOW = 64
_WORDS_PER_STEP = 8
_LOW_BITS = 0x0101010101010101


def with_fingerprints(df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Add ``fingerprint_<size>`` for the windows of ``hashes`` that begin at index ``start``.

    A bit is set if it is set in a majority of the window's word hashes (Charikar, 2002). The 64
    bit counters are packed into the bytes of eight integers, and each window reuses the counts of
    the next shorter one.
    """
    counter_cols = [f"tally_{bit}" for bit in range(8)]
    output_cols = [f"`{name}`" for name in df.columns]
    prev_size = 0
    df = df.selectExpr(*output_cols, *(f"0L AS {name}" for name in counter_cols))
    for size in sorted(window_sizes):
        for positions in batched(range(prev_size, size), _WORDS_PER_STEP):
            word_exprs = [
                f"coalesce(get(hashes, start + {pos}), 0L) AS word_{pos}"
                for pos in positions
            ]
            counter_exprs = [
                " + ".join(
                    [
                        name,
                        *(
                            f"(word_{pos} >>> {bit} & {_LOW_BITS}L)"
                            for pos in positions
                        ),
                    ]
                )
                + f" AS {name}"
                for bit, name in enumerate(counter_cols)
            ]
            df = (
                _split_codegen_method(df)
                .selectExpr("*", *word_exprs)
                .selectExpr(*output_cols, *counter_exprs)
            )
        # With this bias, a counter reaches 64 if and only if its bit is set in a majority of words.
        bias = (64 - (size // 2 + 1)) * _LOW_BITS
        majority_exprs = (
            f"((({name} + {bias}L) >>> 6 & {_LOW_BITS}L) << {bit})"
            for bit, name in enumerate(counter_cols)
        )
        df = df.selectExpr("*", f"{' | '.join(majority_exprs)} AS fingerprint_{size}")
        output_cols = [*output_cols, f"fingerprint_{size}"]
        prev_size = size
    return _split_codegen_method(df.drop(*counter_cols))


def block_keys_sql(fingerprint: str, window_size: int | str) -> list[str]:
    """Return one SQL join key per fingerprint block, tagged with its index and the window size."""
    return [
        f"({window_size} * {N_BLOCKS} + {block}) * {2**BLOCK_BITS}"
        f" | shiftright({fingerprint}, {block * BLOCK_BITS}) & {2**BLOCK_BITS - 1}"
        for block in range(N_BLOCKS)
    ]


def block_flip_masks(radius: int) -> list[int]:
    """Return the bit-flip masks to index each block under to find all matches within ``radius``.

    Two fingerprints within the radius differ in at most ``radius // N_BLOCKS`` bits of some block
    (Norouzi et al., 2012).
    """
    return [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // N_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_bits)
    ]


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Make Spark generate the code for subsequent steps in a new method, leaving rows unchanged.

    Codegen fuses chained projections into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes. Unpivoting one column ends the method without changing or copying any data.
    """
    *id_cols, last_col = df.columns
    return df.unpivot(id_cols, last_col, "_name", last_col).drop("_name")
