from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peerlens.llm import cutting_stock, packing, tokenizing
from peerlens.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)

VOCABULARY = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\t.,'!a1ΣéЖ中\xa0 ́\x85\x1c", "  ", "'s", "The", "<|endoftext|>"]


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_WORDS", 50)
    monkeypatch.setattr(tokenizing, "WORDS_PER_STEP", 7)
    encoder = Encoder(spark, resolve_tokenizer_path(vocabulary))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [reference_token_ids(vocabulary, text) for text in texts]

    assert_matches_reference()


def test_multi_word_tokens_fall_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    tokenizer.add_tokens(["New York"])
    tokenizer.save(str(tmp_path / "vocabulary.json"))
    ids, _ = Encoder(spark, str(tmp_path / "vocabulary.json")).encode(
        pa.array(["In New York."])
    )
    assert ids.tolist() == [*tokenizer.encode("In New York.").ids, 1]


def all_patterns(sizes, capacity):
    patterns = np.array(list(product(*(range(capacity // size + 1) for size in sizes))))
    return patterns[patterns @ sizes <= capacity]


def test_pricing_finds_best_pattern_containing_each_size():
    sizes = np.array([3, 5, 7, 11, 20])
    rng = np.random.default_rng(0)
    patterns = all_patterns(sizes, 31)
    for prices in rng.uniform(-0.2, 1, (30, 5)) * sizes:
        candidate_patterns = cutting_stock.price_patterns(sizes, prices, 31)
        best_values = [
            (patterns[patterns[:, item] > 0] @ prices).max() for item in range(5)
        ]
        assert (candidate_patterns @ sizes <= 31).all()
        np.testing.assert_allclose(candidate_patterns @ prices, best_values)


def test_lp_relaxation_matches_best_basic_feasible_solution():
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([120_000, 60_000, 60_000, 60_000])
    maximal_patterns = [
        pattern for pattern in all_patterns(sizes, 100) if pattern @ sizes > 77
    ]
    bases = (np.array(rows).T for rows in combinations(maximal_patterns, 4))
    solutions = [
        np.linalg.solve(b, demands) for b in bases if abs(np.linalg.det(b)) > 0.5
    ]
    optimum = min(solution.sum() for solution in solutions if solution.min() > -1e-6)
    # Greedy largest-first packing would need 110,000 sequences.
    assert optimum == pytest.approx(90_000)
    assert (
        sum(count for _, count in cutting_stock.plan_patterns(sizes, demands, 100))
        == 90_000
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11), min_size=1
    )
)
def test_plan_meets_demands_exactly(histogram):
    sizes, demands = np.array(sorted(histogram.items())).T
    plan = cutting_stock.plan_patterns(sizes, demands, 64)
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    assert sum(count * pattern for pattern, count in plan).tolist() == demands.tolist()


def test_every_token_is_packed_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 6_000),
        *(random_text(i, i % 40) for i in range(200)),
        *["tie"] * 100,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, [], *rows), resolve_tokenizer_path(VOCABULARY), 64
    )
    assigned_df = packing.assign_to_sequences(
        pieces_df.selectExpr("*", "-1 AS offset", "7 AS rank"), 64
    )
    sequences = to_pandas(packing.assemble_sequences(assigned_df, 64), "sequence_id")
    token_matrix = np.stack([np.frombuffer(ids, "<u4") for ids in sequences.ids])
    assert (
        sequences.sequence_id.tolist() == list(range(len(token_matrix)))
        and token_matrix.shape[1] == 64
    )

    actual = [
        (
            str(p.doc_id),
            p.start,
            p.doc_tokens,
            token_matrix[p.sequence_id, p.offset :][: p.length].tolist(),
        )
        for p in assigned_df.collect()
    ]
    expected = [
        (str(doc_id), start, len(ids), ids[start : start + 64])
        for doc_id, ids in (
            (doc_id, reference_token_ids(VOCABULARY, text)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual) == sorted(expected)
    assert (
        np.count_nonzero(token_matrix)
        == sum(len(ids) for *_, ids in expected)
        > 0.99 * token_matrix.size
    )
    assignments = (
        packing.assign_to_sequences(pieces_df.repartition(5), 64),
        assigned_df.drop("rank"),
    )
    assert_same_rows(*assignments)


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, [random_text(0, 50)]), resolve_tokenizer_path(VOCABULARY)
    )
    assert packing.assign_to_sequences(pieces_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="exceeds the capacity 16"):
        packing.assign_to_sequences(pieces_df, 16)


def test_exact_lengths_need_less_padding_than_merged_lengths(spark):
    pieces_df = spark.range(2990).selectExpr(
        "id AS doc_id", "0L AS start", "id % 299 + 1 AS length"
    )
    assignments = (
        packing.assign_to_sequences(pieces_df, 300, *limits)
        for limits in ((None, None), (20, 3))
    )
    exact, merged = (
        to_pandas(df).groupby("sequence_id").length.sum() for df in assignments
    )
    assert (
        exact.sum() == merged.sum() == 1495 * 300
        and max(exact.max(), merged.max()) == 300
    )
    assert len(exact) <= 1497 < len(merged)
