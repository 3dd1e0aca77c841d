"""Exact token counts, with long texts split into overlapping chunks and encoded in parallel.

A text longer than the chunk size is split at regular offsets, and each chunk overlaps the next.
Chunks are encoded independently, with token offsets. Adjacent chunks are aligned on a stable token
boundary that both contain in their overlap, and the token counts between those boundaries are
summed. If two chunks share no stable boundary, their overlap is widened and both are re-encoded,
until they either align or are merged into one chunk.

Short texts are counted without a shuffle. Only the chunks of long texts are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, collect_list, expr, lag, lead, struct

from peerlens.llm import arrays
from peerlens.llm.stable_boundaries import EncodedText, SharedTokenizer
from peerlens.operators.lookup import LookupTable
from peerlens.runtime import checkpoint

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
OVERLAP_GROWTH_FACTOR = 8
# Candidate boundaries kept per chunk and overlap. If none of them match, the overlap is widened.
_MAX_CANDIDATE_BOUNDARIES = 4

# A chunk starts at split point ``at``, whose overlap is ``head``, and ends ``tail`` characters past
# the ``next`` split point. ``next`` is 0 for the last chunk.
_EXTENT_COLUMNS = ["at", "head", "next", "tail"]
_CHUNK_KEY = [
    pa.field("digest", pa.string()),
    *(pa.field(name, pa.int64()) for name in _EXTENT_COLUMNS),
]
_BOUNDARY_MAP_TYPE = pa.map_(pa.string(), pa.int64())
_CHUNK_SCHEMA = pa.schema([*_CHUNK_KEY, ("text", pa.string())])
_ENCODED_CHUNK_SCHEMA = pa.schema(
    [
        *_CHUNK_KEY,
        ("n_tokens", pa.int64()),
        ("entries", _BOUNDARY_MAP_TYPE),
        ("exits", _BOUNDARY_MAP_TYPE),
    ]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 size of the text) and ``n_tokens`` for each row.

    Regardless of chunk size, the count matches the tokenizer library's count for the full text,
    without added special tokens, truncation or padding. Null text is treated as empty, and invalid
    UTF-8 bytes as replacement characters. Every row is returned, including duplicates and rows with
    a null id, and identical long texts are encoded only once. Empty input yields an empty result,
    and other columns are ignored. A long span is encoded in a single task only if it has no stable
    boundary, such as one very long word.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_unchunked(texts: pa.Array) -> pa.Array:
        return pa.array(map(tokenizer.get().count, texts.to_pylist()), pa.int64())

    is_long = f"n_bytes > {chunk_chars}"
    texts = docs.selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "make_valid_utf8(coalesce(text, '')) AS text",
    ).selectExpr("*", f"if({is_long}, sha2(text, 256), NULL) AS digest")
    long_text_counts = _count_long_text_tokens(
        texts.filter(is_long), tokenizer, chunk_chars, overlap
    )
    short_text_count = arrow_udf(count_unchunked, "long")(
        expr(f"if({is_long}, '', text)")
    )
    doc_counts = checkpoint(
        texts.select("doc_id", "n_bytes", "digest", short_text_count.alias("n_whole"))
    )
    joined = LookupTable(long_text_counts, ["digest"]).attach_to(doc_counts)
    return joined.selectExpr(
        "doc_id", "n_bytes", "coalesce(n_tokens, n_whole) AS n_tokens"
    )


def _count_long_text_tokens(
    texts: DataFrame, tokenizer: SharedTokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Encode long texts in chunks and return ``n_tokens`` for each ``digest``."""

    def split_and_encode(texts_with_extents: DataFrame) -> DataFrame:
        texts_with_extents = texts_with_extents.select("digest", "text", "extents")
        chunks = texts_with_extents.mapInArrow(
            _cut, arrays.to_spark_schema(_CHUNK_SCHEMA)
        ).distinct()
        return chunks.mapInArrow(
            partial(_encode_chunks, tokenizer),
            arrays.to_spark_schema(_ENCODED_CHUNK_SCHEMA),
        )

    split_points_expr = f"sequence(0L, greatest(length(text) - {2 * overlap}, 0L), {chunk_chars}L) AS seams"
    extent_struct = f"struct(at, {overlap}L head, zeroifnull(get(seams, i + 1)) next, {overlap}L tail)"
    extents_expr = f"transform(seams, (at, i) -> {extent_struct}) AS extents"
    chunks = checkpoint(
        _align_chunks(
            split_and_encode(
                texts.selectExpr("*", split_points_expr).selectExpr("*", extents_expr)
            )
        )
    )

    while not chunks.filter("at > 0 AND advance IS NULL").isEmpty():
        target_extents = _widen_overlaps(chunks, chunk_chars, overlap)
        target_chunks = checkpoint(
            target_extents.join(chunks.drop("advance"), target_extents.columns, "left")
        )
        extents_agg = collect_list(struct(*_EXTENT_COLUMNS)).alias("extents")
        pending_extents = LookupTable(
            target_chunks.filter("n_tokens IS NULL").groupBy("digest").agg(extents_agg),
            ["digest"],
        )
        # An aligned split point stays aligned, so later iterations only need these texts.
        texts = pending_extents.attach_to(texts.select("digest", "text")).filter(
            "extents IS NOT NULL"
        )
        texts = checkpoint(texts.dropDuplicates(["digest"]))
        chunks = checkpoint(
            _align_chunks(
                target_chunks.filter("n_tokens IS NOT NULL").union(
                    split_and_encode(texts)
                )
            )
        )
    total_expr = "zeroifnull(sum(advance)) + max_by(n_tokens, at) AS n_tokens"
    return chunks.groupBy("digest").agg(expr(total_expr))


def _align_chunks(chunks: DataFrame) -> DataFrame:
    """Add ``advance``, each chunk's token offset from the previous chunk at a shared boundary."""
    previous_exits = lag("exits").over(Window.partitionBy("digest").orderBy("at"))
    shared_boundary = "array_max(array_intersect(map_keys(before), map_keys(entries)))"
    advance_expr = f"before[{shared_boundary}] - entries[{shared_boundary}] AS advance"
    return chunks.withColumn("before", previous_exits).selectExpr(
        "* EXCEPT (before)", advance_expr
    )


def _widen_overlaps(chunks: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Return the chunk extents after widening the overlaps that failed to align.

    A split point whose overlap exceeds the chunk size is dropped, which merges its two chunks.
    """
    head_expr = (
        f"if(at > 0 AND advance IS NULL, head * {OVERLAP_GROWTH_FACTOR}, head) AS head"
    )
    split_points = chunks.selectExpr("digest", "at", head_expr).filter(
        f"head <= {chunk_chars}"
    )
    text_window = Window.partitionBy("digest").orderBy("at")
    tail = lead("head", default=overlap).over(text_window)
    return split_points.withColumns(
        {"next": lead("at", default=0).over(text_window), "tail": tail}
    )


def _cut(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        (
            digest,
            start,
            head,
            next_start,
            tail,
            text[start : next_start + tail if next_start else None],
        )
        for digest, text, extents in arrays.batches_to_rows(texts)
        for start, head, next_start, tail in map(dict.values, extents)
    )
    return arrays.rows_to_batches(chunks, _CHUNK_SCHEMA)


def _encode_chunks(
    tokenizer: SharedTokenizer, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_chunk(
        digest: str, start: int, head: int, next_start: int, tail: int, text: str
    ) -> tuple:
        encoded = tokenizer.get().encode(text)
        exits = (
            _find_stable_boundaries(encoded, start, next_start, tail)
            if next_start
            else {}
        )
        entries = _find_stable_boundaries(encoded, start, start, head)
        return digest, start, head, next_start, tail, len(encoded.ids), entries, exits

    return arrays.rows_to_batches(
        (encode_chunk(*chunk) for chunk in arrays.batches_to_rows(chunks)),
        _ENCODED_CHUNK_SCHEMA,
    )


def _find_stable_boundaries(
    encoded: EncodedText, chunk_start: int, split_point: int, overlap: int
) -> dict[str, int]:
    """Find candidate stable boundaries in the first three quarters of an overlap.

    Keys combine the text offset and the adjacent token ids. Values are the number of tokens before
    the boundary in this chunk.
    """
    ids = encoded.ids
    offsets = encoded.starts + chunk_start
    candidates = np.flatnonzero(
        encoded.is_stable
        & (offsets > split_point)
        & (offsets < split_point + overlap * 3 // 4)
    )
    return {
        f"{offsets[i]}:{ids[i - 1]}:{ids[i]}": i
        for i in candidates[-_MAX_CANDIDATE_BOUNDARIES:].tolist()
    }
