"""Tokenizers that also report which token boundaries are unaffected by chunking.

A chunk's first and last tokens may differ from those in the encoding of the full text. A boundary
is *stable* if, for two overlapping chunks that share it, concatenating the left chunk's tokens
before it with the right chunk's tokens after it gives exactly the encoding of the combined text.
"""

import json
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from peerlens.llm.tokenizing import supports_per_word_encoding

_SPACE_MARKER = "▁"


class EncodedText(NamedTuple):
    """Token ids, their starting character offsets, and whether each start is a stable boundary."""

    ids: np.ndarray
    starts: np.ndarray
    is_stable: np.ndarray


class PieceTokenizer:
    """SentencePiece wrapper. A boundary is stable if no piece contains its adjacent character pair.

    No merge can cross such a boundary, so the two sides are encoded independently. Boundaries are
    only marked stable if the model's normalizer leaves the text unchanged.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._widths = np.array(list(map(len, pieces)))
        bigrams = set()
        for piece_id, piece in enumerate(pieces):
            if self._model.is_byte(piece_id):
                # With byte fallback, only a character's leading byte counts toward its width.
                self._widths[piece_id] = not 0x80 <= int(piece[1:-1], 16) < 0xC0
            elif not self._model.is_control(piece_id):
                bigrams.update(
                    ord(left) << 32 | ord(right) for left, right in pairwise(piece)
                )
        self._joinable = np.array([*sorted(bigrams), 2**62])

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def encode(self, text: str) -> EncodedText:
        ids = np.array(self._model.encode(text), np.int64)
        escaped = text.replace(" ", _SPACE_MARKER)
        normalized = self._model.normalize(text)
        widths = self._widths[ids]
        starts = np.cumsum(widths) - widths - (len(normalized) - len(text))
        if (
            normalized not in (escaped, _SPACE_MARKER + escaped)
            or self._model.unk_id() in ids
            or not text
        ):
            return EncodedText(ids, starts, np.zeros(len(ids), bool))
        code_points = np.frombuffer(escaped.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        bigrams = code_points.take(starts - 1, mode="clip") << 32 | code_points.take(
            starts, mode="clip"
        )
        is_joinable = self._joinable[self._joinable.searchsorted(bigrams)] == bigrams
        return EncodedText(ids, starts, (starts > 0) & (widths > 0) & ~is_joinable)


class WordTokenizer:
    """Hugging Face ``tokenizers`` wrapper. A boundary is stable at the start of a word.

    Words are encoded independently and matched left to right by a pattern with no lookbehind, so
    two scans that start a word at the same offset agree from there on. Chunking may change the
    last word and anything within an added token's length of either end. No boundaries are marked
    stable for models that pre-tokenize differently.
    """

    def __init__(self, model: bytes):
        config = json.loads(model) | dict.fromkeys(
            ("truncation", "padding", "post_processor")
        )
        self._model = Tokenizer.from_str(json.dumps(config))
        self._by_word = supports_per_word_encoding(config)
        added_token_lengths = (
            len(token["content"]) for token in config.get("added_tokens", [])
        )
        self._guard = max(added_token_lengths, default=0) + len(" 'll")

    def count(self, text: str) -> int:
        return len(self._model.encode(text, add_special_tokens=False))

    def encode(self, text: str) -> EncodedText:
        encoding = self._model.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        word_ids = np.array(encoding.word_ids, np.int64)
        is_word_start = (np.diff(word_ids, prepend=0) > 0) & (
            np.roll(ends, 1) <= starts
        )
        is_interior = (np.minimum(starts, len(text) - starts) > self._guard) & (
            word_ids < word_ids[-1:]
        )
        return EncodedText(
            np.array(encoding.ids), starts, is_word_start & is_interior & self._by_word
        )


class SharedTokenizer:
    """A broadcast ``.model`` or ``.json`` tokenizer, loaded lazily once per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        self._kind = PieceTokenizer if path.endswith(".model") else WordTokenizer
        self._per_worker = spark.sparkContext.broadcast(
            {"file": Path(path).read_bytes()}
        )

    def get(self) -> PieceTokenizer | WordTokenizer:
        state = self._per_worker.value
        if "loaded" not in state:
            state["loaded"] = self._kind(state["file"])
        return state["loaded"]
