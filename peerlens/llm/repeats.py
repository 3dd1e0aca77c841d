"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is the ``min_bytes`` bytes starting at a given position in a text. Shards are
partitioned by content, which avoids comparing every pair of shards:

1. Each window selects an *anchor*: the half-window within it whose first bytes hash lowest. Equal
   windows select equal anchors, so a window with a unique anchor cannot be a duplicate.
2. Consecutive windows with the same anchor form a *segment*. Segments are shuffled by anchor into
   shards; skewed anchors are salted into parts well below the shard size.
3. Each shard's suffix array and longest common prefix (LCP) array identify its equal windows.
4. When an anchor spans several shards, their sorted windows are merged by binary search.

Hashes are only used to co-locate candidate windows. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    when,
)

from peerlens.llm import arrays, suffix_arrays
from peerlens.llm.storage import settle
from peerlens.operators.lookup import LookupTable

MIN_BYTES = 400
SHARD_BYTES = 2**20
SALTS_PER_SHARD = 4
MAX_SEGMENT_WINDOWS = 4096
MERGE_BYTES = 8 * 2**20
_SCAN_BYTES = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Texts are keyed by id and checksum to distinguish rows with duplicate or null ids.
_TEXT_KEY = ["doc_id", "checksum"]
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("checksum", "<i4"), ("start", "<i4")])
_RESOLVED = -1
_RANGE_SCHEMA = "doc_id long, checksum int, start int, n_windows int"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "checksum": pa.int32(),
        "start": pa.int32(),
        "n_windows": pa.int32(),
    }
    | {
        "anchor": pa.int64(),
        "data": pa.binary(),
        "suffixes": pa.binary(),
        "places": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    starts elsewhere, in the same text or another. All occurrences are removed. Null text is
    treated as empty, duplicate rows count as repeats, and a null id is treated like any other id.
    Very long texts are searched in full across multiple shards. Empty input produces empty
    output, and other columns are ignored.
    """
    ranges_df = _with_repeated_ranges(
        docs.select("doc_id", "text"), min_bytes, shard_bytes
    )
    content = coalesce("doc.text", lit("")).cast("binary")
    removal = _cut(content, min_bytes, whole_characters=False)
    return ranges_df.select(
        "doc.doc_id", content.alias("content"), removal.alias("cut")
    ).selectExpr(
        "doc_id",
        "bigint(length(content)) AS n_bytes",
        "cut.spans",
        "coalesce(cut.kept, content) AS kept",
    )


def strip_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated substrings from ``text`` as in ``remove_repeats``, preserving all columns.

    Partially covered characters are removed entirely, and ``n_chars`` is updated if present. Rows
    left with only whitespace after removal are dropped. Rows without repeats are unchanged.
    """
    removal = _cut(col("doc.text").cast("binary"), min_bytes, whole_characters=True)
    stripped_df = _with_repeated_ranges(docs, min_bytes, SHARD_BYTES).select(
        "doc", removal["kept"].cast("string").alias("kept")
    )
    updates = {"text": col("kept"), "n_chars": F.length("kept")}

    def build_output_column(name: str) -> Column:
        original = col("doc")[name]
        if name not in updates:
            return original.alias(name)
        return coalesce(updates[name].cast(docs.schema[name].dataType), original).alias(
            name
        )

    should_keep = col("kept").isNull() | col("kept").rlike(r"\S")
    return stripped_df.filter(should_keep).select(
        *map(build_output_column, docs.columns)
    )


def find_repeated_windows(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the start positions of repeated windows as (``start``, ``n_windows``) ranges."""
    max_shard_bytes = max(shard_bytes, 2 * min_bytes + MAX_SEGMENT_WINDOWS)
    if min_bytes < 1 or max_shard_bytes > suffix_arrays.MAX_BYTES:
        raise ValueError(
            f"Windows and shards must hold 1 to {suffix_arrays.MAX_BYTES} bytes"
        )
    find_segments = arrays.with_memory_release(partial(_find_segments, min_bytes))
    search_shards = arrays.with_memory_release(
        partial(_search_shards, min_bytes, shard_bytes)
    )
    segments_df = texts.mapInArrow(
        find_segments, f"{_RANGE_SCHEMA}, anchor long, n_anchors int"
    )
    repeated_anchors_df = settle(
        segments_df.groupBy("anchor")
        .agg(
            expr("sum(n_anchors) AS n"),
            expr(f"sum(n_windows + {min_bytes - 1}) AS load"),
        )
        .filter("n > 1")
        .drop("n")
    )
    # Both sides of this join are plain shuffles, so Spark can split skewed anchor partitions.
    candidates_df = settle(
        segments_df.join(repeated_anchors_df, "anchor")
        .groupBy(*_TEXT_KEY)
        .agg(expr("collect_set(struct(anchor, load, start, n_windows)) AS segments"))
    )
    n_salts = expr(f"load * {SALTS_PER_SHARD} DIV {shard_bytes} + 1")
    results_df = settle(
        texts.join(candidates_df, _TEXT_KEY)
        .mapInArrow(
            arrays.with_memory_release(partial(_read_segments, min_bytes)),
            "anchor long, load long, doc_id long, checksum int, start int, segment binary",
        )
        .withColumn("salt", pmod(F.hash("doc_id", "start"), n_salts))
        .repartition("anchor", "salt")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_shards, arrays.to_spark_schema(_SEARCH_RESULT_SCHEMA))
    )
    intra_shard_df = results_df.filter("anchor IS NULL").select(
        *_TEXT_KEY, "start", "n_windows"
    )
    return intra_shard_df.union(
        _merge_shards(results_df.filter("anchor IS NOT NULL"), min_bytes)
    )


def _with_repeated_ranges(
    docs: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return each row as a ``doc`` struct with its repeated window ``ranges`` (null if none)."""
    keyed_df = docs.selectExpr(
        "coalesce(bigint(doc_id), 0) AS doc_id",
        "hash(text) AS checksum",
        "struct(*) AS doc",
    )
    texts = keyed_df.select(*_TEXT_KEY, "doc.text").filter(
        octet_length("text") >= min_bytes
    )
    ranges_df = (
        find_repeated_windows(texts, min_bytes, shard_bytes)
        .groupBy(*_TEXT_KEY)
        .agg(expr("sort_array(collect_set(struct(start, n_windows))) AS ranges"))
    )
    return keyed_df.join(settle(ranges_df), _TEXT_KEY, "left")


def _find_segments(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of each text. Segmentation depends only on the text itself."""
    for batch in arrays.slice_batches(batches, "text"):
        data, offsets = arrays.unpack(batch["text"])
        starts, anchor_starts = _pick_anchors(data, offsets, min_bytes)
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[row_ids + 1] - min_bytes + 1
        )
        starts, ends, row_ids, anchor_starts = (
            a[starts < ends] for a in (starts, ends, row_ids, anchor_starts)
        )
        anchors = _compute_fingerprints(data, anchor_starts, _anchor_bytes(min_bytes))
        # Periodic text selects the same anchor repeatedly, so merge those consecutive segments.
        local_starts = starts - offsets[row_ids]
        run_bounds = arrays.run_offsets(
            row_ids, anchors, local_starts // MAX_SEGMENT_WINDOWS
        )
        run_starts = run_bounds[:-1]
        yield pa.record_batch(
            {name: batch[name].take(row_ids[run_starts]) for name in _TEXT_KEY}
            | {
                "start": local_starts[run_starts].astype(np.int32),
                "n_windows": np.add.reduceat(ends - starts, run_starts).astype(
                    np.int32
                ),
                "anchor": anchors[run_starts],
                "n_anchors": np.diff(run_bounds).astype(np.int32),
            }
        )


def _anchor_bytes(min_bytes: int) -> int:
    return (min_bytes + 1) // 2


def _pick_anchors(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window and anchor offsets for windows that start a text or select a new anchor."""
    n_candidates = min_bytes - _anchor_bytes(min_bytes) + 1
    unused_bits = 8 * max(8 - _anchor_bytes(min_bytes), 0)
    starts, anchor_starts = [], []
    for block_start in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
        block = data[block_start : block_start + _SCAN_BYTES + min_bytes - 1]
        size = len(block) - min_bytes + n_candidates
        # Pack the hash in the high 32 bits and the position in the low, so ties resolve leftmost.
        minima = (
            (suffix_arrays.uint64_windows(block)[:size] << unused_bits)
            * _HASH_MULTIPLIER
            >> 32
            << 32
        )
        minima |= np.arange(size, dtype=np.uint64)
        covered = 1
        while step := min(covered, n_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        is_boundary = np.concatenate([[True], minima[1:] != minima[:-1]])
        is_boundary[0] = (
            not anchor_starts
            or anchor_starts[-1][-1] != block_start + int(minima[0]) % 2**32
        )
        is_boundary[
            offsets[(offsets >= block_start) & (offsets < block_start + len(minima))]
            - block_start
        ] = True
        if is_boundary.any():
            starts.append(block_start + np.flatnonzero(is_boundary))
            anchor_starts.append(
                block_start + (minima[is_boundary] % 2**32).astype(np.int64)
            )
    return np.concatenate(starts), np.concatenate(anchor_starts)


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    view = data.data
    digests = (
        xxhash.xxh3_64_intdigest(view[start : start + length]) for start in starts.data
    )
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _read_segments(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        data, offsets = arrays.unpack(batch["text"])
        row_ids = np.repeat(np.arange(len(batch)), batch["segments"].value_lengths())
        anchors, loads, starts, n_windows = batch["segments"].flatten().flatten()
        positions, lengths = (
            offsets[row_ids] + starts.to_numpy(),
            n_windows.to_numpy() + min_bytes - 1,
        )
        # Pass bytes because PyArrow never releases a memoryview that it converts.
        content = data.tobytes()
        segments = [
            content[pos : pos + n]
            for pos, n in zip(positions.tolist(), lengths.tolist())
        ]
        yield pa.record_batch(
            {"anchor": anchors, "load": loads}
            | {name: batch[name].take(row_ids) for name in _TEXT_KEY}
            | {"start": starts, "segment": pa.array(segments, pa.binary())}
        )


def _search_shards(
    min_bytes: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Shard and search anchor-sorted segments, splitting at anchor boundaries where possible."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        offsets = arrays.unpack(segments["segment"])[1]
        group_bounds = arrays.run_offsets(segments["anchor"].to_numpy())
        start = 0
        while offsets[-1] - offsets[start] > shard_bytes:
            end = start + next(arrays.split_by_size(offsets[start:], shard_bytes))[1]
            boundary = group_bounds[np.searchsorted(group_bounds, end, "right") - 1]
            end = boundary if boundary > start else end
            yield from _search_shard(segments[start:end], min_bytes)
            start = end
        pending = [segments[start:]] if start < len(segments) else []
    for segments in pending:
        yield from _search_shard(segments, min_bytes)


def _search_shard(segments: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard's repeated windows, then its sorted windows for anchors that span shards.

    Segments are deduplicated before building the suffix array, and each window is weighted by
    its segment's occurrence count.
    """
    encoded = segments["segment"].dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), arrays.unpack(
        encoded.dictionary
    )
    lengths = np.diff(offsets)
    segment_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    weights = np.zeros(len(data), np.int32)
    window_starts = arrays.expand_ranges(offsets[:-1], lengths - min_bytes + 1)
    weights[window_starts] = np.bincount(codes)[segment_ids[window_starts]]

    suffix_array = suffix_arrays.build_suffix_array(data)
    prefix_ids = np.cumsum(
        suffix_arrays.build_lcp_array(data, suffix_array, min_bytes) < min_bytes
    )
    is_window = weights[suffix_array] > 0
    suffix_array = suffix_array.compress(is_window)
    prefix_ids = prefix_ids.compress(is_window)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array] = (
        np.bincount(prefix_ids, weights[suffix_array])[prefix_ids] > 1
    )

    segment_locations = np.rec.fromarrays(
        [segments[name].to_numpy() for name in _LOCATION_DTYPE.names], _LOCATION_DTYPE
    )
    repeat_starts = np.flatnonzero(is_repeated)
    run_bounds = arrays.run_offsets(
        repeat_starts - np.arange(len(repeat_starts)), segment_ids[repeat_starts]
    )
    run_starts = repeat_starts[run_bounds[:-1]]
    first_run = np.searchsorted(run_starts, offsets)
    n_runs = np.diff(first_run)[codes]
    run_ids = arrays.expand_ranges(first_run[codes], n_runs)
    locations = np.repeat(segment_locations, n_runs)
    locations["start"] += (
        run_starts[run_ids] - offsets[segment_ids[run_starts[run_ids]]]
    )
    ranges = _build_range_batch(locations, np.diff(run_bounds)[run_ids])
    null_columns = [
        pa.nulls(len(ranges), dtype)
        for dtype in _SEARCH_RESULT_SCHEMA.types[ranges.num_columns :]
    ]
    yield pa.record_batch(ranges.columns + null_columns, schema=_SEARCH_RESULT_SCHEMA)

    anchors = segments["anchor"].to_numpy()
    group_starts = arrays.run_offsets(anchors)[:-1]
    spans_shards = (
        np.add.reduceat(lengths[codes], group_starts)
        < segments["load"].to_numpy()[group_starts]
    )
    distinct_starts = suffix_array[arrays.run_offsets(prefix_ids)[:-1]]
    first_row = np.unique(codes, True)[1]
    for anchor in anchors[group_starts[spans_shards]].tolist():
        suffixes = distinct_starts[
            anchors[first_row[segment_ids[distinct_starts]]] == anchor
        ]
        locations = segment_locations[first_row[segment_ids[suffixes]]]
        locations["start"] += suffixes - offsets[segment_ids[suffixes]]
        locations["start"][is_repeated[suffixes]] = _RESOLVED
        low, high = suffixes.min(), suffixes.max() + min_bytes
        blobs = (part.tobytes() for part in (data[low:high], suffixes - low, locations))
        yield from arrays.rows_to_batches(
            [(None, None, None, len(suffixes), anchor, *blobs)], _SEARCH_RESULT_SCHEMA
        )


def _merge_shards(sorted_windows_df: DataFrame, min_bytes: int) -> DataFrame:
    """Find windows duplicated across shards.

    Each anchor's windows are hash-partitioned into buckets (``lane``) of bounded size.
    """
    record_dtype = np.dtype([("key", f"S{min_bytes}"), ("place", _LOCATION_DTYPE)])

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "places"):
            for anchor, n_lanes, data, suffixes, locations in arrays.batches_to_rows(
                [batch]
            ):
                data = np.frombuffer(data, np.uint8)
                suffixes = np.frombuffer(suffixes, np.int32)
                lanes = _compute_fingerprints(data, suffixes, min_bytes) % n_lanes
                lane_order = np.argsort(lanes, kind="stable")
                chunk_size = max(arrays.SLICE_BYTES // min_bytes, 1)
                for indices in np.split(
                    lane_order, range(chunk_size, len(lane_order), chunk_size)
                ):
                    keys = sliding_window_view(data, min_bytes)[suffixes[indices]]
                    records = np.empty(len(indices), record_dtype)
                    records["key"] = keys.view(record_dtype["key"]).ravel()
                    records["place"] = np.frombuffer(locations, _LOCATION_DTYPE)[
                        indices
                    ]
                    bounds = arrays.run_offsets(lanes[indices])
                    run_lanes = lanes[indices[bounds[:-1]]]
                    runs = arrays.pack(records, bounds)
                    anchors = np.full(len(run_lanes), anchor)
                    yield pa.record_batch(
                        {"anchor": anchors, "lane": run_lanes, "run": runs}
                    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            np.frombuffer(run.as_buffer(), record_dtype)
            for b in batches
            for run in b["run"]
        )
        for duplicates in suffix_arrays.merge_runs(runs):
            locations = duplicates["place"][duplicates["place"]["start"] != _RESOLVED]
            if len(locations):
                yield _build_range_batch(locations, np.ones(len(locations)))

    n_lanes = expr(f"sum(n_windows) * {min_bytes} DIV {MERGE_BYTES} + 1 AS n_lanes")
    return (
        LookupTable(sorted_windows_df.groupBy("anchor").agg(n_lanes), ["anchor"])
        .attach_to(sorted_windows_df)
        .select("anchor", "n_lanes", "data", "suffixes", "places")
        .mapInArrow(
            arrays.with_memory_release(partition_windows),
            "anchor long, lane long, run binary",
        )
        .groupBy("anchor", "lane")
        .applyInArrow(find_duplicates, _RANGE_SCHEMA)
    )


def _build_range_batch(places: np.ndarray, n_windows: np.ndarray) -> pa.RecordBatch:
    columns = {
        name: np.ascontiguousarray(places[name]) for name in _LOCATION_DTYPE.names
    }
    return pa.record_batch(columns | {"n_windows": n_windows.astype(np.int32)})


def _cut(content: Column, min_bytes: int, whole_characters: bool) -> Column:
    """Return a struct of the ``spans`` covered by a row's ranges and the remaining ``kept`` bytes.

    ``kept`` is null if nothing is removed.
    """
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_schema = pa.schema({"spans": pa.list_(span_type), "kept": pa.binary()})

    def remove_spans(text: bytes | None, starts: np.ndarray, ends: np.ndarray) -> tuple:
        spans: list[tuple[int, int]] = []
        for start, end in zip(starts.tolist(), ends.tolist()):
            while whole_characters and start > 0 and text[start] >> 6 == 2:
                start -= 1
            while whole_characters and end < len(text) and text[end] >> 6 == 2:
                end += 1
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], end)
            else:
                spans.append((start, end))
        edges = [0, *(edge for span in spans for edge in span), None]
        return spans, text and b"".join(
            text[a:b] for a, b in zip(edges[::2], edges[1::2])
        )

    def remove_spans_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        starts, n_windows = (field.to_numpy() for field in ranges.flatten().flatten())
        bounds = np.cumsum(ranges.value_lengths().fill_null(0).to_numpy())[:-1]
        edges = (
            np.split(edge, bounds)
            for edge in (starts, starts + n_windows + min_bytes - 1)
        )
        results = pa.array(
            list(map(remove_spans, texts.to_pylist(), *edges)), pa.struct(result_schema)
        )
        arrays.release_memory()
        return results

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    remove_spans_udf = arrow_udf(
        remove_spans_batch, arrays.to_spark_schema(result_schema)
    ).asNondeterministic()
    return remove_spans_udf(when(col("ranges").isNotNull(), content), "ranges")
