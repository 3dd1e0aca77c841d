"""Build each document's set of word shingles, ordered by ascending document frequency.

Documents are partitioned into blocks of a few megabytes. Each block sends its distinct shingles,
packed and pre-aggregated, to buckets that sum the counts and return one byte per shingle. This
counts every document without a broadcast, and a frequent shingle costs only one entry per block.

With very many buckets, a block would send a single shingle to each and packing would not help.
Each sender is therefore limited to ``FAN_OUT`` receivers. Beyond that, counts are aggregated over
several shuffle hops, and responses are routed back along the same path.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, monotonically_increasing_id, pmod, xxhash64

from peerlens.llm import arrays
from peerlens.llm.storage import settle
from peerlens.runtime import get_shuffle_partitions

BLOCK_BYTES = 2 * 2**20
BLOCKS_PER_BUCKET = 4
FAN_OUT = 8192
SIGNATURE_WORDS = 8
_HASH_BITS = 56
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_SET_SCHEMA = """doc_id long, size long, n_unique long,
    digest binary, shared array<long>, signature array<long>"""
_COUNT_SCHEMA = "bucket long, sender long, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender long, bucket long, classes binary"


class _ShuffleHop(NamedTuple):
    """A shuffle stage in which each bucket receives one hash range from one group of senders.

    The final hop has a single group.
    """

    n_ranges: int
    n_groups: int


def build_ordered_shingles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the frequency-ordered shingle set of each row with a non-null ``doc_id``.

    ``size`` is the set size and ``n_unique`` counts the shingles found in no other row. If a set
    has too many unique shingles to reach ``threshold``, the remaining columns are null. Otherwise,
    ``shared`` holds its non-unique shingles as ascending integers that combine a frequency class
    and a 56-bit hash; ``digest`` is identical for equal sets; and ``signature`` holds the parities
    of the counts of ``shared`` in 512 hash bins.
    """
    blocks, n_blocks = _partition_into_blocks(docs)
    hops = _plan_hops(n_blocks // BLOCKS_PER_BUCKET)
    counts = blocks.applyInArrow(
        lambda block: _count_block(width, hops[0], block), _COUNT_SCHEMA
    )
    return blocks.cogroup(_lookup_frequency_classes(counts, hops[1:])).applyInArrow(
        partial(_order_block, width, threshold), _SHINGLE_SET_SCHEMA
    )


def _partition_into_blocks(docs: DataFrame) -> tuple[GroupedData, int]:
    """Hash-partition texts by id into blocks of up to roughly ``BLOCK_BYTES``.

    Returns the grouped texts and the block count. If the rows of a single id would overflow a
    block, all rows are partitioned by a generated row id instead. These ids are checkpointed first
    so that partitioning is deterministic across task retries.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).dropna()
    n_bytes, has_skewed_id = (
        texts.groupBy("doc_id")
        .agg(expr("sum(octet_length(text) + 16) AS load"), expr("count(*) AS n_rows"))
        .selectExpr(
            "zeroifnull(sum(load))", f"any(n_rows > 1 AND load > {BLOCK_BYTES})"
        )
        .first()
    )
    n_blocks = max(
        n_bytes // BLOCK_BYTES, 4 * get_shuffle_partitions(docs.sparkSession)
    )
    partition_key = "doc_id"
    if has_skewed_id:
        texts = settle(texts.withColumn("number", monotonically_increasing_id()))
        partition_key = "number"
    block = pmod(xxhash64(partition_key), n_blocks).alias("block")
    return texts.select("doc_id", "text", block).groupBy("block"), n_blocks


def _plan_hops(n_buckets: int) -> list[_ShuffleHop]:
    """Plan the fewest hops of equal fan-out that produce at least ``n_buckets`` buckets."""
    n_hops = next(n for n in count(1) if FAN_OUT**n >= n_buckets)
    fan_out = math.ceil(n_buckets ** (1 / n_hops))
    return [
        _ShuffleHop(fan_out**n, fan_out ** (n_hops - n)) for n in range(1, n_hops + 1)
    ]


def _lookup_frequency_classes(
    counts: DataFrame, hops: Sequence[_ShuffleHop]
) -> GroupedData:
    """Aggregate over the remaining ``hops`` and return the keys' frequency classes by sender."""
    buckets = counts.groupBy("bucket")
    if not hops:
        return buckets.applyInArrow(_aggregate_bucket, _RESPONSE_SCHEMA).groupBy(
            "sender"
        )
    forwarded_df = buckets.applyInArrow(
        lambda bucket: _forward_counts(hops[0], bucket), _COUNT_SCHEMA
    )
    cogrouped = buckets.cogroup(_lookup_frequency_classes(forwarded_df, hops[1:]))
    return cogrouped.applyInArrow(_relay_responses, _RESPONSE_SCHEMA).groupBy("sender")


def _count_block(width: int, hop: _ShuffleHop, block: pa.Table) -> pa.Table:
    vocabulary, _, shingle_ids = _build_shingle_sets(block["text"], width)
    return _partition_counts(
        hop, block["block"][0], vocabulary, np.bincount(shingle_ids)
    )


def _partition_counts(
    hop: _ShuffleHop, sender: pa.Scalar, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Bucket sorted hashes by their high 32 bits. The final hop uses the low 32 bits as the key.

    A rare key collision inflates a shingle's frequency equally for all documents, so is harmless.
    """
    range_ids = ((hashes >> 32) * np.uint64(hop.n_ranges) >> 32).astype(np.int64)
    bounds = arrays.run_offsets(range_ids)
    return pa.table(
        {
            "bucket": range_ids[bounds[:-1]] * hop.n_groups
            + sender.as_py() % hop.n_groups,
            "sender": pa.repeat(sender, len(bounds) - 1),
            "keys": arrays.pack(
                hashes if hop.n_groups > 1 else hashes.astype(np.uint32), bounds
            ),
            "counts": arrays.pack(counts.clip(max=2**16 - 1).astype(np.uint16), bounds),
        }
    )


def _forward_counts(hop: _ShuffleHop, bucket: pa.Table) -> pa.Table:
    hashes, key_ids = np.unique(
        arrays.unpack(bucket["keys"], np.uint64)[0], return_inverse=True
    )
    totals = np.bincount(key_ids, arrays.unpack(bucket["counts"], np.uint16)[0])
    return _partition_counts(hop, bucket["bucket"][0], hashes, totals)


def _relay_responses(bucket: pa.Table, answers: pa.Table) -> pa.Table:
    hashes, bounds = arrays.unpack(bucket["keys"], np.uint64)
    key_ids = np.unique(hashes, return_inverse=True)[1]
    return _build_responses(bucket, _unpack_frequency_classes(answers)[key_ids], bounds)


def _build_responses(
    bucket: pa.Table, freq_classes: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    routing_keys = bucket.select(["sender", "bucket"])
    return routing_keys.append_column("classes", arrays.pack(freq_classes, bounds))


def _unpack_frequency_classes(answers: pa.Table) -> np.ndarray:
    """Return a sender's frequency classes in the order of its sorted hashes."""
    return arrays.unpack(answers.sort_by("bucket")["classes"])[0]


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    """Return each key's frequency class: 0 for one document, then three classes per doubling."""
    keys, bounds = arrays.unpack(bucket["keys"], np.uint32)
    key_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_ids, arrays.unpack(bucket["counts"], np.uint16)[0])
    freq_classes = (3 * np.log2(totals)).clip(max=127).astype(np.uint8)[key_ids]
    return _build_responses(bucket, freq_classes, bounds)


def _order_block(
    width: int, threshold: Fraction, block: pa.Table, answers: pa.Table
) -> pa.Table:
    vocabulary, row_ids, shingle_ids = _build_shingle_sets(block["text"], width)
    freq_classes = _unpack_frequency_classes(answers)
    is_shared = freq_classes[shingle_ids] > 0
    sizes = np.bincount(row_ids, minlength=len(block))
    n_shared = np.bincount(row_ids.compress(is_shared), minlength=len(block))
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )

    shingle_ids = shingle_ids.compress(is_shared & is_candidate[row_ids])
    hashes = (vocabulary[shingle_ids] >> 64 - _HASH_BITS).astype(np.int64)
    tokens = freq_classes[shingle_ids].astype(np.int64) << _HASH_BITS | hashes
    bounds = arrays.lengths_to_offsets(n_shared * is_candidate)
    digests, shared_sets, signatures = ([None] * len(block) for _ in range(3))
    for row in np.flatnonzero(is_candidate):
        shared_sets[row] = np.sort(tokens[bounds[row] : bounds[row + 1]])
        salt = (
            b"" if n_shared[row] == sizes[row] else f"{block['doc_id'][row]}".encode()
        )
        digests[row] = xxhash.xxh3_128_digest(shared_sets[row].tobytes() + salt)
        bin_counts = np.bincount(
            shared_sets[row] % (64 * SIGNATURE_WORDS), minlength=64 * SIGNATURE_WORDS
        )
        signatures[row] = np.packbits(bin_counts & 1).view(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "n_unique": sizes - n_shared,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared_sets, pa.list_(pa.int64())),
            "signature": pa.array(signatures, pa.list_(pa.int64())),
        }
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted shingle hashes and its distinct (row index, hash index) pairs."""
    word_hashes, n_words = _hash_words(texts)
    n_shingles = np.where(n_words > width, n_words - width + 1, n_words > 0)
    # Zero-pad each text so that one with fewer than `width` words still produces a shingle.
    offsets = arrays.lengths_to_offsets(n_words + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.expand_ranges(offsets[:-1], n_words)] = word_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for pos in range(width):
        hashes = (
            hashes ^ hashes >> 32 ^ padded[pos : pos + len(hashes)]
        ) * _HASH_MULTIPLIER
    hashes = hashes[arrays.expand_ranges(offsets[:-1], n_shingles)]
    vocabulary, shingle_ids = np.unique(hashes, return_inverse=True)
    pairs = np.sort(np.repeat(np.arange(len(n_words)), n_shingles) << 32 | shingle_ids)
    pairs = pairs[arrays.run_offsets(pairs)[:-1]]
    return vocabulary, pairs >> 32, pairs & 2**32 - 1


def _hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return word hashes and per-text word counts."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    row_ids = pc.list_parent_indices(tokens).to_numpy().compress(is_word)
    return hashes[codes.compress(is_word)], np.bincount(row_ids, minlength=len(texts))
