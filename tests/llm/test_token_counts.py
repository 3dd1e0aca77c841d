"""Tests that chunked token counts match the tokenizer libraries' counts for the full text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from peerlens.llm import queries, token_counts
from peerlens.llm.token_counts import count_tokens
from peerlens.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import data_dir
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *"ab ' \n\t.,!é́̂中😀𠀀▁ΟΣ0",
    "  ",
    "'ll",
    "'s",
    "<|endoftext|>",
    "<s>",
    "the",
    "ing",
]


def reference_token_counts(vocabulary, texts):
    if vocabulary != SENTENCEPIECE_MODEL:
        return [len(reference_token_ids(vocabulary, text)) - 1 for text in texts]
    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(vocabulary))
    return [len(model.encode(text or "")) for text in texts]


def make_edge_case_text(seed):
    """Generate runs of whitespace, punctuation, combining marks, letters and special tokens.

    Many of the runs are longer than the chunk overlap.
    """
    rng = random.Random(seed)
    return "".join(
        rng.choice(FRAGMENTS) * rng.choice([1] * 12 + [2, 7, 90]) for _ in range(400)
    )


@pytest.mark.parametrize(
    "vocabulary", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, vocabulary):
    long_text = random_text(0, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(make_edge_case_text, range(80)),
        long_text,
        long_text,
        "a" * 5001,
        " " * 3001,
        "中" * 300,
    ]
    docs = documents(spark, texts, (None, long_text), (3, "x"))
    actual = count_tokens(
        docs, resolve_tokenizer_path(vocabulary), chunk_chars=400, overlap=48
    ).collect()
    doc_ids, texts = [*range(len(texts)), None, 3], [*texts, long_text, "x"]
    byte_lengths = [len((text or "").encode()) for text in texts]
    expected = zip(doc_ids, byte_lengths, reference_token_counts(vocabulary, texts))
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_reencodes_only_chunks_at_mismatched_boundary(spark, monkeypatch):
    n_chunks = spark.sparkContext.accumulator(0)
    original_cut = token_counts._cut

    def cut_spy(texts):
        for batch in original_cut(texts):
            n_chunks.add(len(batch))
            yield batch

    monkeypatch.setattr(token_counts, "_cut", cut_spy)
    filler = random_text(1, 9000) * 40
    text = filler[: 5 * 32_768 - 9] + "a" * 900 + filler[: 55 * 32_768 - 891]
    (row,) = count_tokens(
        documents(spark, [text]), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).collect()
    assert [row.n_tokens] == reference_token_counts(
        SENTENCEPIECE_MODEL, [text]
    ) and n_chunks.value == 60 + 2


def test_handles_empty_input_and_invalid_utf8(spark):
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).isEmpty()
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    expected = (1, 3, *reference_token_counts(SENTENCEPIECE_MODEL, ["a�b"]))
    assert count_tokens(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).collect() == [expected]


def test_query_counts_tokens_for_all_documents(spark):
    docs = sorted(queries.documents(spark, data_dir("sf0.01")).collect())
    counts = reference_token_counts(SENTENCEPIECE_MODEL, [doc.text for doc in docs])
    expected = [
        (d.doc_id, len(d.text.encode()), n, n > 4096) for d, n in zip(docs, counts)
    ]
    assert sorted(queries.token_counts(spark, data_dir("sf0.01")).collect()) == expected
