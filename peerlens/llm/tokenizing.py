"""Encode texts to token ids on executors, caching words to avoid encoding them repeatedly."""

import json
import os
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from peerlens.llm import arrays

END_ID = 1
ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 800_000
MAX_CACHED_WORD_BYTES = 48
WORDS_PER_STEP = 2**20
WORDS_PER_CALL = 1024

# The split pattern of end-of-word tokenizers, and the normalisers that need no cross-word context.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Encode texts as ``tokenizers`` does without added special tokens, then append ``end_id``.

    Byte-level and end-of-word tokenizers never merge across the end of a run of letters, and never
    merge a space that precedes a non-whitespace character with the text before it. For these
    tokenizers, texts are split at those boundaries and the words are looked up in a bounded cache.
    All other tokenizers encode whole texts.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int = END_ID):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config |= dict.fromkeys(("truncation", "padding", "post_processor"))
        added_token_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        self._end_id = end_id
        self._by_word = supports_per_word_encoding(config)
        self._ends_word = np.arange(256) < 128
        self._ends_word[list(added_token_chars.encode())] = False
        # Workers reuse their copy of a broadcast variable, so the cache persists across tasks.
        state = {"json": json.dumps(config), "cache": [pa.array([], pa.binary())] * 2}
        self._per_worker = spark.sparkContext.broadcast(state)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Texts must be non-null."""
        data, text_offsets = arrays.unpack(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_letter = (data | 0x20) - ord("a") < 26
            word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
            is_boundary[word_ends] = self._ends_word[data[word_ends]]
            space_offsets = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[space_offsets[~_MAY_START_SPACE[data[space_offsets + 1]]]] = (
                True
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded_batches = (
            self._encode_words(
                arrays.pack(data, word_offsets[start : start + WORDS_PER_STEP + 1])
            )
            for start in range(0, len(word_offsets) - 1, WORDS_PER_STEP)
        )
        ids, id_offsets = arrays.unpack(
            pa.chunked_array(encoded_batches, pa.binary()), ID_DTYPE
        )
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words via the cache, two Arrow arrays that use far less memory than a dict."""
        state = self._per_worker.value
        dict_encoded = words.dictionary_encode()
        cached_words, cached_ids = state["cache"]
        match_indices = pc.index_in(cached_words, dict_encoded.dictionary)
        lookup_indices = np.full(len(dict_encoded.dictionary), -1)
        lookup_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        cache_misses = dict_encoded.dictionary.filter(lookup_indices < 0)
        lookup_indices[lookup_indices < 0] = len(cached_words) + np.arange(
            len(cache_misses)
        )
        miss_batches = (
            cache_misses.slice(start, WORDS_PER_CALL)
            for start in range(0, len(cache_misses), WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([cached_ids, *map(self._encode_unseen, miss_batches)])
        # Frequent words appear early, so entries are not evicted when the cache is full.
        cacheable_indices = np.flatnonzero(
            pc.binary_length(cache_misses).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        if len(
            indices_to_cache := cacheable_indices[
                : MAX_CACHED_WORDS - len(cached_words)
            ]
        ):
            state["cache"] = (
                pa.concat_arrays([cached_words, cache_misses.take(indices_to_cache)]),
                pa.concat_arrays(
                    [cached_ids, ids.take(len(cached_words) + indices_to_cache)]
                ),
            )
        return ids.take(lookup_indices).take(dict_encoded.indices)

    def _encode_unseen(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, concatenating them at safe boundaries to halve encoding time."""
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        word_offsets = arrays.lengths_to_offsets(list(map(len, texts)))
        can_concat = [
            self._by_word and text[0] == " " and text[1:2].isalpha()
            for text in texts[1:]
        ]
        segment_bounds = np.flatnonzero(np.logical_not([False, *can_concat, False]))
        segments = [
            "".join(texts[start:end]) for start, end in pairwise(segment_bounds)
        ]
        encoding = self._tokenizer().encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        relative_offsets = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        token_offsets = (
            word_offsets[segment_bounds][np.array(encoding.word_ids, np.int64)]
            + relative_offsets
        )
        return arrays.pack(
            np.array(encoding.ids, ID_DTYPE),
            np.searchsorted(token_offsets, word_offsets),
        )

    def _tokenizer(self) -> Tokenizer:
        state = self._per_worker.value
        if "tokenizer" not in state:
            state["tokenizer"] = Tokenizer.from_str(state["json"])
        return state["tokenizer"]


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether per-word encoding is known to match whole-text encoding for a tokenizer."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_pre_tokenizer = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    is_byte_level = (
        first_pre_tokenizer.get("type") == "ByteLevel"
        and first_pre_tokenizer.get("use_regex", True)
        and not first_pre_tokenizer.get("add_prefix_space")
        and not normalizers
    )
    is_end_of_word = (
        first_pre_tokenizer.get("pattern") == {"Regex": _WORD_END_PATTERN}
        and (first_pre_tokenizer.get("behavior"), first_pre_tokenizer.get("invert"))
        == ("Removed", True)
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
    )
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in config.get("added_tokens", [])
    )
    return bool(is_byte_level or is_end_of_word) and not has_cross_word_tokens
