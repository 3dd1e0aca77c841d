"""Synthetic text, and test DataFrames whose column names collide with the operators' internal ones."""

import random
from collections import Counter
from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from peerlens.llm.tokenizing import resolve_tokenizer_path
from peerlens.runtime import create_small_df

CONFLICTING_COLUMNS = """doc score lang_pred checksum words hashes start size block digest ranges kept ids n
    length offset sequence_id component_id n_shingles id item item_id key category payload
    section chunk rank query_id dimension""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "\0a\0\0",
    "İstanbul ΟΔΟΣ 中文字 😀 é",
    "<|endoftext|> it's",
]


def random_text(
    seed: int | str, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with new random words."""
    words = text.split()
    for position in positions:
        words[position] = random_text(
            f"{positions}{position}", 2, "qrstuvwxyz"
        ).replace(" ", "")
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: Sequence, *extra_rows: tuple) -> DataFrame:
    """Build a DataFrame of ``texts`` with IDs from 0, plus any extra ``(doc_id, text)`` rows."""
    df = create_small_df(
        spark, [*enumerate(texts), *extra_rows], "doc_id long, text string"
    )
    return with_conflicting_columns(df.repartition(3))


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(vocabulary))


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    return [*_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 1]


def reference_span_removal(texts, window_size):
    """Yield each text's duplicate spans and remaining bytes by counting all sliding byte windows."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~duplicate_mask].tobytes()
