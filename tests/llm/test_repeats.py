import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from peerlens.llm import repeats, suffix_arrays
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    reference_span_removal,
    random_text,
)


def assert_matches_reference(docs, size, **options):
    rows = docs.select("doc_id", "text").collect()
    expected = [
        (str(row.doc_id), len((row.text or "").encode()), *result)
        for row, result in zip(
            rows, reference_span_removal([row.text for row in rows], size)
        )
    ]
    actual = [
        (str(row.doc_id), row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in repeats.remove_repeats(docs, size, **options).collect()
    ]
    assert sorted(actual) == sorted(expected)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=40),
    st.integers(1, 50),
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts, limit):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffixes = sorted(text[i:] for i in range(len(text)))
    suffix_array = suffix_arrays.build_suffix_array(data)
    assert [text[i:] for i in suffix_array] == suffixes
    lcp = [
        min(len(os.path.commonprefix(p)), limit)
        for p in zip(suffixes, [b"", *suffixes])
    ]
    assert suffix_arrays.build_lcp_array(data, suffix_array, limit).tolist() == lcp


def test_remove_repeats_matches_reference_at_length_threshold_and_on_edge_cases(spark):
    passage = random_text("passage", 300)
    long_text = random_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{marker}{passage[:399]}{marker}" for marker in "AB"),
        *(f"{marker}{passage[500:900]}{marker}" for marker in "CD"),
        passage[1000:1300],
        passage[1300:1600],
        passage[1000:1600],
        long_text + long_text[70_000:70_450],
        replace_words(long_text[100_000:104_000], 50, 90, 400),
        "é" * 200,
        "z" * 401,
        "ab " * 40_000,
    ]
    duplicate_text = random_text("twice", 90)
    null_id_text = random_text("thrice", 90)
    extra_rows = [
        (50, duplicate_text),
        (50, duplicate_text),
        (50, random_text(1, 99)),
        (None, null_id_text),
        (None, f"!{null_id_text}"),
    ]
    assert_matches_reference(documents(spark, texts, *extra_rows), 400)


@pytest.mark.parametrize("size", [1, 13, 40])
def test_windows_are_merged_across_shards(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "MERGE_BYTES", 20_000)
    rng = random.Random(size)
    shared_text = random_text(0, 5)[:28]
    noise = ["".join(rng.choices("a\0", k=rng.randint(0, 30))) for _ in range(300)]
    texts = [
        f"{left}{shared_text}{right}" for left, right in zip(noise[::2], noise[1::2])
    ]
    assert_matches_reference(
        documents(spark, [*texts, *texts[:1] * 60, "€"]), size, shard_bytes=700
    )


def test_strip_repeats_preserves_schema_and_utf8_boundaries(spark):
    passage = random_text(0, 20)
    texts = [
        f"one ä{passage}é two",
        f"three Ĥ{passage}è four",
        f" {passage}\n",
        "clean",
        "",
        None,
    ]
    docs = documents(spark, texts).withColumn("n_chars", lit(-1))
    stripped_df = repeats.strip_repeats(docs, 50)
    assert stripped_df.dtypes == docs.dtypes
    assert sorted(
        stripped_df.select("doc_id", "text", "n_chars", "kept").collect()
    ) == [
        (0, "one  two", 8, "kept"),
        (1, "three  four", 11, "kept"),
        *((doc_id, texts[doc_id], -1, "kept") for doc_id in (3, 4, 5)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()
