from pathlib import Path

import numpy as np
import pytest

from peerlens.llm.token_store import Shard, TokenStore
from peerlens.llm.tokenizing import resolve_tokenizer_path
from peerlens.llm.wavelet import WaveletMatrix
from tests.helpers import to_pandas
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)

VOCABULARY = "word_bpe_49k.json"


@pytest.mark.parametrize(
    ("size", "n_ids"), [(1, 1), (512, 1), (513, 2), (1024, 256), (9000, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(size, n_ids):
    rng = np.random.default_rng(size)
    ids = rng.permutation(
        np.append(rng.zipf(1.2, size // 2), np.arange(size - size // 2)) % n_ids
    )
    shard = Shard(np.array([7]), np.array([0, size]), WaveletMatrix.of(ids))
    matrix = Shard.from_bytes(shard.to_bytes()).tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in [*ids[:40], n_ids]:
        start, end = sorted(rng.integers(size + 1, size=2))
        assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, start, end) == (ids[start:end] == token).sum()


def test_reopened_store_returns_documents_tokens_counts_and_occurrences(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 20_000),
        *(random_text(i, 30) for i in range(150)),
    ]
    rows = [(-5, "first"), *enumerate(texts), (900, "a"), (900, "a"), (900, "b")]
    docs = documents(spark, [], *rows[::-1], (None, "no id"))
    store_dir = str(tmp_path / "a store")
    TokenStore.write(
        docs, store_dir, resolve_tokenizer_path(VOCABULARY), shard_tokens=500
    )
    store = TokenStore.open(spark, store_dir)
    expected = [reference_token_ids(VOCABULARY, t) for _, t in rows]
    corpus = np.concatenate(expected)
    offsets = np.cumsum([0, *map(len, expected)])
    assert len(list(Path(store_dir).glob("*.wavelet"))) == store.shards.count() > 20

    actual = to_pandas(store.documents(), "start")
    assert actual.doc_id.tolist() == [doc_id for doc_id, _ in rows]
    assert (actual.start.tolist(), actual.n_tokens.sum()) == (
        offsets[:-1].tolist(),
        len(corpus),
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual.ids] == expected

    span = to_pandas(
        store.tokens_between(len(corpus) - 2000, len(corpus) + 9), "position"
    )
    assert span.token_id.tolist() == corpus[-2000:].tolist()
    assert dict(store.count([1, 1, 10**6]).collect()) == {1: len(rows), 10**6: 0}
    eos_tokens = to_pandas(store.occurrences(1), "position")
    assert eos_tokens.position.tolist() == (offsets[1:] - 1).tolist()
    assert eos_tokens.doc_id.equals(actual.doc_id) and eos_tokens.offset.equals(
        actual.n_tokens - 1
    )


def test_write_accepts_empty_corpus_and_rejects_existing_store(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), resolve_tokenizer_path(VOCABULARY)
    assert TokenStore.write(*args).documents().isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(*args)
