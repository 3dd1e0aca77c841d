"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from peerlens.llm import decontamination, simhash
from peerlens.runtime import create_small_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, *rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id long, text string")
    )


def shingles(words, width):
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}


def brute_force_matches(texts, items, width=5, threshold=0.8):
    shingle_sets = [shingles(item.split(), width) for item in items]
    frequencies = Counter(
        shingle for item_shingles in shingle_sets for shingle in item_shingles
    )
    rows = []
    for doc_id, words in enumerate(map(str.split, texts)):
        doc_shingles = set().union(*(shingles(words, n + 1) for n in range(width)))
        for item_id, item_shingles in enumerate(shingle_sets):
            if len(words) < 2 or not item_shingles & doc_shingles:
                continue
            total_weight = sum(1 / frequencies[shingle] for shingle in item_shingles)
            candidates = []
            for start in range(len(words)):
                for n in range(1, len(words) - start + 1):
                    span_shingles = shingles(words[start : start + n], width)
                    shared_weight = sum(
                        1 / frequencies[shingle]
                        for shingle in item_shingles & span_shingles
                    )
                    candidates.append(
                        (
                            -shared_weight
                            / (total_weight + len(span_shingles - item_shingles)),
                            start,
                            n,
                        )
                    )
            neg_similarity, start, n = min(candidates)
            if -neg_similarity >= threshold:
                rows.append((doc_id, item_id, start, n, -neg_similarity))
    return rows


def collect_matches(spark, texts, items, *options):
    tables = documents(spark, texts), make_benchmark_df(spark, *enumerate(items))
    return sorted(
        map(tuple, decontamination.find_contamination(*tables, *options).collect())
    )


def test_fingerprints_match_bitwise_majority_vote(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 140)
    hashes[70:] = -1
    sizes = decontamination.WINDOW_SIZES
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    rows = [(hashes.tolist(), start) for start in (0, 5, 70)]
    rows = create_small_df(spark, rows, "hashes array<long>, start int")
    for _, start, *fingerprints in simhash.with_fingerprints(rows, sizes).collect():
        majority_bits = [
            bits[start : start + size].sum(axis=0) > size / 2 for size in sizes
        ]
        assert fingerprints == np.packbits(majority_bits).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 9])
def test_flip_masks_cover_at_least_one_block_within_hamming_radius(radius):
    rng = random.Random(radius)
    flip_masks = set(simhash.block_flip_masks(radius))
    for _ in range(2000):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert flip_masks & {diff_mask >> shift & 0xFFFF for shift in (0, 16, 32, 48)}


def test_index_returns_exactly_the_windows_within_hamming_radius(spark):
    item = random_text("item", 25)
    texts = [
        item,
        *(
            replace_words(item, *random.Random(i).sample(range(25), i % 3))
            for i in range(90)
        ),
    ]
    docs = documents(spark, texts)
    hashed_df = docs.selectExpr("doc_id", "split(text, ' ') AS words")
    hashed_df = hashed_df.selectExpr("doc_id AS digest", decontamination._HASHES_SQL)
    bits = np.unpackbits(
        np.array([row.hashes for row in sorted(hashed_df.collect())]).view(np.uint8)
    )
    fingerprints = bits.reshape(len(texts), 24, 64).sum(axis=1) > 12
    distances = (fingerprints != fingerprints[0]).sum(axis=1)
    window_df = hashed_df.filter("digest = 0").selectExpr(
        "0 AS item", "hashes", "0 AS start", "24 size"
    )
    window_df = decontamination._fingerprint_windows(
        window_df.selectExpr("*", "75 AS margin"), [24]
    )
    hits_df = decontamination._hits(
        hashed_df, window_df, decontamination.HAMMING_RADIUS
    )
    assert (
        sorted(row.digest for row in hits_df.collect())
        == np.flatnonzero(distances <= 7).tolist()
    )
    assert {7, 8} <= set(distances)
    assert collect_matches(spark, texts, [item], 5, 0) == brute_force_matches(
        texts, [item], 5, 0
    )


def test_finds_copies_of_any_length_at_any_offset(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ROWS", 600)
    items = [
        (n, random_text(f"item{n}", n))
        for n in (2, 3, 5, 6, 13, 14, 30, 49, 64, 65, 66, 300)
    ]
    texts = [*EDGE_CASE_TEXTS, random_text("clean", 3000)]
    expected = []
    for n, item in items:
        for n_before, n_after in (
            (0, 0),
            (0, 9),
            (n + 1, 0),
            (7, 7),
            (20_000 * (n == 30), 1),
        ):
            expected.append((len(texts), n, n_before, n, 1.0))
            variant = item.upper().replace(" ", ",\n ") if n_before == 7 else item
            texts.append(
                f"{random_text(1, n_before)} {variant} {random_text(2, n_after)}"
            )
        texts.append(" ".join(item.split()[: n // 2]))
    rows = [*items, items[0], (90, None), (91, "?!"), (92, "x")]
    matches_df = decontamination.find_contamination(
        documents(spark, texts), make_benchmark_df(spark, *rows)
    )
    assert sorted(matches_df.collect()) == expected


def test_edited_copy_scores_match_brute_force(spark):
    items = [random_text(i, 60 + i) for i in range(30)]
    passages = [
        replace_words(item, *range(20, 20 + 9 * (i % 3 + 1), 9))
        for i, item in enumerate(items)
    ]
    texts, expected = [
        f"{random_text(-1, 11)} {text} {random_text(-2, 11)}" for text in passages
    ], {}
    for i, (item, words) in enumerate(
        zip(map(str.split, items), map(str.split, texts))
    ):
        item_shingles = shingles(item, 3)
        windows = (
            shingles(words[start : start + len(item)], 3) for start in range(len(words))
        )
        expected[i, i] = max(
            len(item_shingles & window) / len(item_shingles | window)
            for window in windows
        )
    expected = {
        pair: similarity for pair, similarity in expected.items() if similarity >= 0.8
    }
    tables = documents(spark, texts), make_benchmark_df(spark, *enumerate(items))
    actual = {
        row[:2]: row[-1]
        for row in decontamination.find_contamination(*tables, 3).collect()
    }
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.9 * len(expected) >= 18
    )


def test_shorter_and_longer_copies_are_scored_on_the_matched_span(spark):
    items, variants = [random_text(f"item{n}", n) for n in (46, 47, 48)], []
    for words in map(str.split, items):
        variants += [
            words[:-7],
            words[7:],
            words[:4] + words[5:],
            [*words[:5], "zz", *words[5:]],
        ]
    texts = [
        f"{random_text(1, 9)} {' '.join(variant)} {random_text(2, 9)}"
        for variant in variants
    ]
    expected = brute_force_matches(texts, items)
    assert collect_matches(spark, texts, items) == expected and len(expected) == len(
        texts
    )


def test_detects_and_drops_truncated_items(spark):
    items = [random_text(f"item{n}", n) for n in (13, 17, 25, 26, 33, 49, 52)]
    texts = []
    for words in map(str.split, items):
        max_trim = (len(words) - 4) // 5
        texts += map(
            " ".join,
            (words[:-1], words[:-max_trim], words[max_trim:], words[: -max_trim - 1]),
        )
    expected = brute_force_matches(texts, items)
    assert collect_matches(spark, texts, items) == expected and len(
        expected
    ) == 3 * len(items)
    tables = documents(spark, texts), make_benchmark_df(spark, *enumerate(items))
    clean_df = decontamination.drop_contaminated(*tables)
    assert {row.text for row in clean_df.collect()} == set(texts[3::4])


def test_finds_all_single_word_edits_that_meet_threshold(spark):
    items = [random_text(f"item{n}", n) for n in (13, 15, 17, 25, 33, 49, 59)]
    texts = []
    for item, words in zip(items, map(str.split, items)):
        for pos in range(len(words)):
            with_insertion = [*words[:pos], "zz", *words[pos:]]
            with_deletion = words[:pos] + words[pos + 1 :]
            for variant in (
                replace_words(item, pos),
                " ".join(with_insertion),
                " ".join(with_deletion),
            ):
                texts.append(f"{random_text(1, 2)} {variant} {random_text(2, 2)}")
    expected = brute_force_matches(texts, items)
    assert collect_matches(spark, texts, items) == expected and len(expected) > 400


def test_windows_scale_with_item_length_and_hamming_radius_improves_recall(
    spark, monkeypatch
):
    original_hits = decontamination._hits
    sizes = set()

    def record_window_sizes(texts, windows, radius):
        sizes.update(row.size for row in windows.collect())
        return original_hits(texts, windows, radius)

    monkeypatch.setattr(decontamination, "_hits", record_window_sizes)
    items = [random_text(f"item{n}", 44) for n in range(40)]
    texts = [" ".join(words[:21] + words[22:]) for words in map(str.split, items)]
    assert collect_matches(spark, texts, items) == brute_force_matches(texts, items)
    assert len(collect_matches(spark, texts, items, 5, 0.8, 0)) < 10 and sizes == {
        24,
        32,
    }


def test_large_text_repeating_an_item_is_verified_in_bounded_chunks(spark):
    item = random_text("item", 20)
    assert collect_matches(spark, [f"x {f'{item} ' * 17_000}"], [item]) == [
        (0, 0, 1, 20, 1.0)
    ]


def test_repetitive_match_can_be_much_longer_than_item(spark):
    item = random_text("item", 80)
    words = item.split()
    texts = [
        " ".join([*words[:pos], *["zz"] * 110, *words[pos:]]) for pos in (14, 40, 66)
    ]
    expected = brute_force_matches(texts, [item])
    assert [row[3] for row in expected] == [190] * 3
    assert collect_matches(spark, [*texts, f"{item} " * 250], [item]) == [
        *expected,
        (3, 0, 0, 80, 1.0),
    ]


@pytest.mark.parametrize(("width", "threshold"), [(1, 0.8), (2, 0.5), (5, 0.6)])
def test_repetitive_texts_and_shared_shingles_are_scored_exactly(
    spark, width, threshold
):
    rng = random.Random(width)
    vocabulary = ["a", "b", "cc", "longer"]
    base_item = rng.choices(vocabulary, k=16)
    items, texts = [base_item, base_item[:9] + rng.choices(vocabulary, k=6)], []
    for _ in range(150):
        words = [
            word
            for word in rng.choice(items) * rng.randint(1, 2)
            if rng.random() > 0.05
        ]
        pos = rng.randrange(len(words))
        words[pos:pos] = rng.choices([*vocabulary, "zz"], k=rng.randint(0, 25))
        texts.append(" ".join(words))
    items = list(map(" ".join, items))
    expected = brute_force_matches(texts, items, width, threshold)
    assert (
        collect_matches(spark, texts, items, width, threshold) == expected
        and len(expected) > 50
    )


def test_ignores_shared_template_and_filters_null_or_duplicate_ids_by_text(spark):
    template = random_text("template", 64)
    items = [f"{template} {random_text(i, 6)}" for i in range(10)]
    extra_rows = [
        (None, items[1]),
        (None, "fine"),
        (7, items[2]),
        (7, items[2]),
        (7, "also fine"),
    ]
    docs = documents(spark, [template, items[0], None], *extra_rows)
    clean_df = decontamination.drop_contaminated(
        docs, make_benchmark_df(spark, *enumerate(items))
    )
    assert clean_df.dtypes == docs.dtypes
    assert {row.text for row in clean_df.collect()} == {
        template,
        None,
        "fine",
        "also fine",
    }


def test_empty_benchmark_returns_no_matches(spark):
    assert decontamination.find_contamination(
        documents(spark, ["a b"]), make_benchmark_df(spark)
    ).isEmpty()
