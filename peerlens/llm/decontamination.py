"""Detect benchmark contamination in documents, using only built-in Spark functions.

Each benchmark item is covered by overlapping windows close to its own length, and every text is
scanned with sliding windows of those sizes at a stride of one word. A Hamming block index finds all
windows whose SimHash is within a given radius of an item window's. Passages of every length around
each cluster of hits are then verified by their exact weighted shingle similarity to the item.

Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and spacing.
Texts are re-read to verify the hits, and are shuffled only if there are too many hits to broadcast.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, col, count_distinct, expr

from peerlens.llm import simhash
from peerlens.operators.lookup import LookupTable
from peerlens.runtime import checkpoint

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.8
HAMMING_RADIUS = 7
# Each item uses the two largest window sizes that fit within its shortest possible match.
WINDOW_SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48)
# Stride between an item's windows, per size. It never exceeds the gap to the next size.
WINDOW_STRIDES = (1, 1, 1, 1, 1, 4, 4, 4, 3, 4, 6)
# How far a passage may extend beyond the hits, in item lengths. Bounds the verification cost.
MAX_STRETCH = 3
END_WORDS = 16
# Index rows have a fixed width, so this caps a broadcast at about 64 MB.
MAX_INDEX_ROWS = 1_000_000

_WORDS_SQL = r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0)"
# One feature per word except the last. Short words are hashed together with the next word, because
# stop words would otherwise make the fingerprints of unrelated windows similar.
_HASHES_SQL = """transform(
    slice(words, 1, greatest(size(words) - 1, 0)),
    (word, i) -> if(octet_length(word) > 4, xxhash64(word), xxhash64(word, words[i + 1]))
) AS hashes"""
# Unigram shingles do not depend on the next word, so their features must not either.
_WORD_HASHES_SQL = (
    "if(size(words) > 1, transform(words, word -> xxhash64(word)), array()) AS hashes"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = SIMILARITY_THRESHOLD,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Find the best passage for each document and item (``item_id``, ``text``) that it contains.

    Returns ``doc_id``, ``start_word`` (zero-based), ``item_id``, ``n_words`` and ``similarity``,
    the weighted Jaccard index of their shingles. An item's shingle has weight ``1 / n`` if ``n``
    distinct items contain it, so shared templates do not match. All other shingles have weight 1.

    Every verbatim excerpt that meets the threshold is found, regardless of the radius. An edited
    copy is found if it has a window within the radius of an item window, as nearly all do.

    An item shorter than ``width`` words is a single shingle. Empty tables, and texts or items that
    are null or under two words, produce no matches. Cost is linear in text length, however often a
    text repeats an item. Duplicate rows count once, null ids are preserved, ties are broken by
    earliest and then shortest passage, and other columns are ignored.
    """
    return _find_matches(docs, items, width, threshold, radius).drop("checksum")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = SIMILARITY_THRESHOLD,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns.

    Null texts are kept. Rows are shuffled only if there are too many flagged rows to broadcast.
    """
    join_key_sql = "coalesce(bigint(doc_id), 0) AS doc_id"
    flagged = _find_matches(docs, items, width, threshold, radius).selectExpr(
        join_key_sql, "checksum", "1 flag"
    )
    keyed_docs = docs.selectExpr(
        join_key_sql, "hash(text) AS checksum", "struct(*) AS doc"
    )
    joined = LookupTable(flagged.distinct(), ["doc_id", "checksum"]).attach_to(
        keyed_docs
    )
    return joined.filter("flag IS NULL").select("doc.*")


def with_prefixes_and_suffixes(items: DataFrame, n_words: int = END_WORDS) -> DataFrame:
    """Append the first and last ``n_words`` words of each longer item as items with the same id.

    These catch items that were truncated or split. A prefix or suffix shared by different items is
    treated as a template and skipped.
    """
    affixes_sql = f"explode(array(slice(words, 1, {n_words}), slice(words, -{n_words}, {n_words})))"
    unique_affixes = (
        items.selectExpr("item_id", f"{_WORDS_SQL} AS words")
        .filter(f"size(words) > {n_words}")
        .selectExpr("*", f"{affixes_sql} AS part")
        .groupBy(array_join("part", " ").alias("text"))
        .agg(
            F.min("item_id").alias("item_id"), count_distinct("words").alias("n_items")
        )
        .filter("n_items = 1")
    )
    return items.select("item_id", "text").union(
        unique_affixes.select("item_id", "text")
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, width: int, threshold: float, radius: int
) -> DataFrame:
    items = checkpoint(
        items.selectExpr("item_id", f"{_WORDS_SQL} AS words")
        .filter("size(words) > 1")
        .distinct()
        .selectExpr("*", "xxhash64(item_id, words) AS item")
        .selectExpr("*", f"least(size(words), {width}) AS width")
    )
    item_shingles = checkpoint(_build_weighted_shingles(items))
    weighted_items = item_shingles.groupBy("item", "item_id", "width").agg(
        expr("sort_array(collect_list(struct(shingle, weight))) AS weighted")
    )
    hashes_sql = _HASHES_SQL if width > 1 else _WORD_HASHES_SQL
    texts = docs.selectExpr("doc_id", "text", "xxhash64(text) AS digest")
    hashed = texts.selectExpr("digest", f"{_WORDS_SQL} AS words").selectExpr(
        "digest", hashes_sql
    )
    windows = _build_item_windows(
        items.selectExpr("item", "width", hashes_sql), item_shingles, threshold
    )
    hits_by_text = _hits(hashed, windows, radius).groupBy("digest")
    hits = hits_by_text.agg(
        expr("collect_list(struct(item, first, last, offset, length)) AS hits")
    )
    hit_contexts_sql = """inline(transform(hits, hit -> struct(
        hit.item AS item, hit.offset AS offset, hit.first AS first, hit.last AS last,
        slice(words, hit.offset + 1, hit.length) AS words
    )))"""
    candidates = (
        LookupTable(hits, ["digest"])
        .attach_to(texts)
        .filter("hits IS NOT NULL")
        .selectExpr(
            "doc_id", "hash(text) AS checksum", f"{_WORDS_SQL} AS words", "hits"
        )
        .selectExpr("doc_id", "checksum", hit_contexts_sql)
        .groupBy("doc_id", "checksum", "item", "first", "last", "words")
        .agg(F.min("offset").alias("offset"))
    )
    regions = _with_search_region(
        LookupTable(weighted_items, ["item"]).attach_to(candidates), threshold
    )

    sum_weights_sql = (
        "aggregate({}.weight, 0D, (total, weight) -> total + weight)".format
    )
    intersection_sql = sum_weights_sql(
        "filter(weighted, entry -> array_contains(shingles, entry.shingle))"
    )
    union_sql = "item_weight + size(array_except(shingles, weighted.shingle))"
    best_match_sql = (
        "min(struct(-similarity AS gap, start_word, size(passage) AS n_words))"
    )
    return (
        _with_best_passage(
            regions.selectExpr("*", f"{sum_weights_sql('weighted')} AS item_weight")
        )
        .selectExpr("*", f"array_distinct({_shingles_sql('passage')}) AS shingles")
        .selectExpr("*", f"{intersection_sql} / ({union_sql}) AS similarity")
        .groupBy("doc_id", "checksum", "item_id")
        .agg(expr(f"{best_match_sql} FILTER (WHERE similarity > 0) AS best"))
        .filter(col("best.gap") <= -threshold)
        .selectExpr(
            "* EXCEPT (best)",
            "best.start_word",
            "best.n_words",
            "-best.gap AS similarity",
        )
    )


def _with_search_region(candidates: DataFrame, threshold: float) -> DataFrame:
    """Trim ``words`` to the ``region``, starting at ``origin``, where a match can include a hit.

    A match has at most ``item shingle count / threshold`` distinct shingles, so it cannot span a
    margin with more. If a margin has duplicate shingles, that side of ``words`` is not trimmed.
    """
    margin_sql = f"try_divide(size(weighted), {max(threshold, 0)}D) + 1"
    all_distinct_sql = "size(array_distinct({})) = reach".format
    return (
        candidates.selectExpr("*", f"int(least({margin_sql}, size(words))) AS reach")
        .selectExpr(
            "*",
            "slice(words, greatest(first - reach, 0) + 1, reach + width - 1) AS before",
            "slice(words, last + 2, reach + width - 1) AS after",
        )
        .selectExpr(
            "*",
            f"if({all_distinct_sql(_shingles_sql('before'))}, greatest(first - reach, 0), 0) AS origin",
            f"if({all_distinct_sql(_shingles_sql('after'))}, last + reach + width, size(words)) AS stop",
        )
        .selectExpr(
            "* EXCEPT (words)", "slice(words, origin + 1, stop - origin) AS region"
        )
    )


def _with_best_passage(regions: DataFrame) -> DataFrame:
    """Add the ``passage`` most similar to the item in each region, and its ``start_word``.

    Adding one of the item's shingles never lowers the similarity, so the best passage starts where
    a run of them starts. A single pass from each such position scores every end position. A shingle
    is skipped if its previous occurrence (``seen``) is inside the passage.
    """
    indexed_sql = (
        f"transform({_shingles_sql('region')}, (s, i) -> struct(s AS shingle, i AS at))"
    )
    steps_sql = """sort_array(transform(sorted, (own, i) -> struct(
        own.at AS at,
        if(get(sorted, i - 1).shingle = own.shingle, get(sorted, i - 1).at, -1) AS seen,
        get(weighted, int(array_position(weighted.shingle, own.shingle)) - 1).weight AS weight
    )))"""
    starts_sql = "filter(steps, s -> s.weight IS NOT NULL AND get(steps, s.at - 1).weight IS NULL).at"
    neg_similarity_sql = "-(so_far.shared + step.weight) / so_far.either"
    sweep_sql = f"""aggregate(
        slice(steps, opening + 1, size(steps)),
        struct(0D AS shared, item_weight AS either, 0D AS gap, opening AS closing),
        (so_far, step) -> CASE
            WHEN step.seen >= opening THEN so_far
            WHEN step.weight IS NULL THEN struct(
                so_far.shared AS shared,
                so_far.either + 1 AS either,
                so_far.gap AS gap,
                so_far.closing AS closing
            )
            ELSE struct(
                so_far.shared + step.weight AS shared,
                so_far.either AS either,
                least({neg_similarity_sql}, so_far.gap) AS gap,
                if({neg_similarity_sql} < so_far.gap, step.at, so_far.closing) AS closing
            )
        END,
        swept -> struct(swept.gap AS gap, opening AS at, swept.closing - opening + width AS n_words)
    )"""
    return (
        regions.selectExpr("*", f"sort_array({indexed_sql}) AS sorted")
        .selectExpr("*", f"{steps_sql} AS steps")
        .selectExpr(
            "*", f"array_min(transform({starts_sql}, opening -> {sweep_sql})) AS chosen"
        )
        .selectExpr(
            "*",
            "offset + origin + chosen.at AS start_word",
            "slice(region, chosen.at + 1, chosen.n_words) AS passage",
        )
    )


def _hits(texts: DataFrame, windows: DataFrame, radius: int) -> DataFrame:
    """Find clusters of text windows within the Hamming radius of an item window, per text and item.

    Each cluster has the ``offset`` and ``length`` of its surrounding context, and the ``first`` and
    ``last`` word positions that its windows cover, relative to that context.
    """
    windows = checkpoint(windows)
    counts_by_size = dict(windows.groupBy("size").count().collect())
    sizes = sorted(counts_by_size) or WINDOW_SIZES[:1]
    flip_masks = simhash.block_flip_masks(radius)

    positions = texts.selectExpr(
        "*", f"explode(sequence(0, greatest(size(hashes) - {sizes[0]}, 0))) AS start"
    )
    probe_keys = [
        key
        for size in sizes
        for key in simhash.block_keys_sql(f"fingerprint_{size}", size)
    ]
    probes = simhash.with_fingerprints(positions, sizes).selectExpr(
        "*", f"explode(array({', '.join(probe_keys)})) AS key"
    )
    index_keys = simhash.block_keys_sql("fingerprint", "size")
    index = windows.selectExpr("*", f"explode(array({', '.join(index_keys)})) AS key")

    def with_neighbour_keys(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"explode(array({', '.join(map(str, flip_masks))})) AS flip"
        )
        return exploded.selectExpr("* EXCEPT (key, flip)", "key ^ flip AS key")

    # Either join side can be expanded to neighbouring keys. Expanding the index is faster if it can
    # still be broadcast. An index too large even unexpanded is split into chunks, one scan each.
    n_index_rows = sum(counts_by_size.values()) * simhash.N_BLOCKS
    if n_index_rows * len(flip_masks) <= MAX_INDEX_ROWS:
        index = with_neighbour_keys(index)
    else:
        probes = with_neighbour_keys(probes)
    n_chunks = n_index_rows // MAX_INDEX_ROWS + 1
    cluster_cols = "digest", "item", "margin", "cluster"

    def probe_chunk(chunk_id: int) -> DataFrame:
        index_chunk = index.filter(
            f"pmod(hash(item, fingerprint), {n_chunks}) = {chunk_id}"
        )
        return checkpoint(
            probes.join(broadcast(index_chunk), "key")
            .filter(
                f"bit_count({_fingerprint_for_size_sql(sizes)} ^ fingerprint) <= {radius}"
            )
            .filter("start + size <= size(hashes)")
            .selectExpr("*", "start DIV margin AS cluster")
            .groupBy(*cluster_cols)
            .agg(expr("min(start) AS first"), expr("max(start + size - 1) AS last"))
        )

    return (
        reduce(DataFrame.union, map(probe_chunk, range(n_chunks)))
        .groupBy(*cluster_cols)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .selectExpr("*", "greatest(first - margin, 0) AS offset")
        .withColumns(
            {column: expr(f"{column} - offset") for column in ("first", "last")}
        )
        .selectExpr("*", "last + margin AS length")
    )


def _build_item_windows(
    items: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Fingerprint the windows covering each item and add the search ``margin`` for its matches.

    The shortest match consists of the item's highest-weight shingles. The larger windows still fit
    within it, and the smaller ones overlap enough that it contains one wherever it starts.
    """
    prior_weight_sql = (
        "sum(weight) OVER (PARTITION BY item ORDER BY weight DESC, start) - weight"
    )
    min_shingle_counts = (
        shingles.selectExpr(
            "item",
            f"({prior_weight_sql}) / sum(weight) OVER (PARTITION BY item) AS share",
        )
        .groupBy("item")
        .agg(expr(f"greatest(count_if(share < {threshold - 1e-9}D), 1) AS n_needed"))
    )
    valid_sizes_sql = f"filter(array{WINDOW_SIZES[::-1]}, n -> n <= greatest(n_needed + width - 2, 1))"
    max_start_sql = "size(hashes) - size"
    stride_sql = f"map_from_arrays(array{WINDOW_SIZES}, array{WINDOW_STRIDES})[size]"
    windows = (
        items.join(min_shingle_counts, "item")
        .selectExpr(
            "item", "hashes", f"explode(slice({valid_sizes_sql}, 1, 2)) AS size"
        )
        .selectExpr("*", f"{MAX_STRETCH} * (size(hashes) + 1) AS margin")
        .selectExpr(
            "*",
            f"explode(array_union(sequence(0, {max_start_sql}, {stride_sql}), array({max_start_sql}))) start",
        )
    )
    return _fingerprint_windows(windows, WINDOW_SIZES)


def _fingerprint_windows(windows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    return simhash.with_fingerprints(windows, sizes).selectExpr(
        "item", "margin", "size", f"{_fingerprint_for_size_sql(sizes)} AS fingerprint"
    )


def _build_weighted_shingles(items: DataFrame) -> DataFrame:
    """Return each item's distinct shingles with their ``weight`` and first position (``start``)."""
    item_shingles = (
        items.selectExpr("*", "xxhash64(words) AS wording")
        .selectExpr(
            "* EXCEPT (words)",
            f"posexplode({_shingles_sql('words')}) AS (start, shingle)",
        )
        .groupBy("item", "item_id", "width", "wording", "shingle")
        .agg(F.min("start").alias("start"))
    )
    weights = item_shingles.groupBy("shingle").agg(
        expr("1 / count(DISTINCT wording) AS weight")
    )
    return item_shingles.join(weights, "shingle")


def _shingles_sql(words_col: str) -> str:
    """Build SQL for the shingles of a word array, in order, using the row's ``width``."""
    starts_sql = f"sequence(1, greatest(size({words_col}) - width + 1, 1))"
    return (
        f"transform({starts_sql}, i -> array_join(slice({words_col}, i, width), ' '))"
    )


def _fingerprint_for_size_sql(sizes: Sequence[int]) -> str:
    return f"CASE size {' '.join(f'WHEN {size} THEN fingerprint_{size}' for size in sizes)} END"
