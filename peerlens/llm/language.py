"""Language identification by multinomial naive Bayes over hashed character n-grams.

Text is lower-cased and every non-letter is treated as a space. The features are the n-grams of
each word, including its surrounding spaces. Fitting pre-aggregates counts within each task, so
only counts are shuffled; prediction needs no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from peerlens.llm import arrays

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 17
N_BUCKETS = 2**BUCKET_BITS
MAX_MATRIX_BYTES = 128 * 2**20
SMOOTHING = 0.1
MIN_SCORE = 0.65
BLOCK_CHARS = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with one log-prior and one row of log-probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        smoothing: float = SMOOTHING,
        max_bytes: int = MAX_MATRIX_BYTES,
    ) -> "LanguageModel":
        """Fit the model on all rows with non-null ``text`` and ``lang``, including duplicates.

        If there are no such rows, the model has no languages and always predicts undetermined. Any
        number of languages is supported: the number of hash buckets (at most 2**17) is chosen to
        keep the broadcast matrix within ``max_bytes``. Other columns are ignored.
        """
        labelled_df = docs.select("lang", "text").dropna()
        n_docs = dict(labelled_df.groupBy("lang").count().collect())
        languages = sorted(n_docs)
        bits = min(
            max(max_bytes // (4 * len(n_docs) or 1), 2).bit_length() - 1, BUCKET_BITS
        )
        cell_counts = (
            labelled_df.mapInArrow(
                partial(_count_ngrams_task, languages, bits), "cell long, n long"
            )
            .groupBy(col("cell").cast("int").alias("cell"))
            .agg(F.sum("n").cast("float").alias("n"))
            .toArrow()
        )
        counts = np.full((len(languages), 2**bits), smoothing, np.float32)
        counts.flat[cell_counts["cell"].to_numpy()] += cell_counts["n"].to_numpy()
        priors = np.array(
            [n_docs[language] / sum(n_docs.values()) for language in languages]
        )
        return cls(
            languages,
            np.log(priors),
            np.log(counts / counts.sum(axis=1, keepdims=True)),
        )

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and its posterior probability, ``score``.

        Text that is null or has no letters gets ``und`` with score 0. Text is never truncated,
        and ties go to the language that sorts first.
        """
        broadcast_params = spark.sparkContext.broadcast(vars(self))

        def classify_batch(texts: pa.Array) -> pa.Array:
            return LanguageModel(**broadcast_params.value)._classify(texts)

        classify_udf = arrow_udf(classify_batch, "lang_pred string, score double")
        return classify_udf(coalesce(text, lit("")))

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        logits = np.tile(self.log_priors, (len(texts), 1))
        is_scored = np.zeros(len(texts), bool)
        bits = self.log_probabilities.shape[1].bit_length() - 1
        for rows, buckets, counts in _sparse_counts(texts, np.arange(len(texts)), bits):
            row_starts = arrays.run_offsets(rows)[:-1]
            is_scored[rows[row_starts]] = bool(self.languages)
            for lang_idx, weights in enumerate(self.log_probabilities):
                terms = weights[buckets] * counts
                logits[rows[row_starts], lang_idx] += np.add.reduceat(terms, row_starts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if is_scored.any():
            logits = logits[is_scored]
            labels[is_scored] = np.array(self.languages, object)[logits.argmax(axis=1)]
            scores[is_scored] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(labels, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, including duplicates and null ids."""
    prediction = model.predict(docs.sparkSession, col("text"))
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    Drops text that is null or has no letters and, if ``wanted`` is given, languages not in it.
    Without ``wanted``, a model with no languages cannot classify, so it keeps all other rows.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}") & lit(wanted is None))
    pred = model.predict(docs.sparkSession, col("text"))
    is_allowed = lit(True) if wanted is None else pred["lang_pred"].isin(list(wanted))
    return docs.filter(
        is_allowed & (pred["score"] >= max(min_score, 0.5 / len(model.languages)))
    )


def _count_ngrams_task(
    languages: list[str], bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(languages), 2**bits), np.int64)
    for batch in batches:
        lang_ids = pc.index_in(
            batch["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        for rows, buckets, counts in _sparse_counts(batch["text"], lang_ids, bits):
            totals[rows, buckets] += counts
    nonzero_cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": nonzero_cells, "n": totals.take(nonzero_cells)})


def _sparse_counts(texts: pa.Array, row_ids: np.ndarray, bits: int) -> Iterator[tuple]:
    """Yield n-gram counts as sorted (row id, bucket, count) arrays for each block of text."""
    texts, row_ids = texts.cast(pa.binary()), row_ids.astype(np.int64) << bits
    for first, end in arrays.split_by_size(arrays.unpack(texts)[1], arrays.SLICE_BYTES):
        padded = [
            f" {t.decode(errors='replace').lower()} "
            for t in texts[first:end].to_pylist()
        ]
        joined = "".join(padded)
        offsets = arrays.lengths_to_offsets(list(map(len, padded)))
        for start in range(0, len(joined), BLOCK_CHARS):
            chars_per_text = np.diff(offsets.clip(start, start + BLOCK_CHARS))
            width = chars_per_text.sum() + MAX_ORDER
            block = joined[start : start + width].ljust(width)
            keys = np.sort(
                _ngram_keys(block, np.repeat(row_ids[first:end], chars_per_text), bits)
            )
            if len(keys):
                run_offsets = arrays.run_offsets(keys)
                keys = keys[run_offsets[:-1]]
                yield keys >> bits, keys & (2**bits - 1), np.diff(run_offsets)


def _ngram_keys(block: str, prefixes: np.ndarray, bits: int) -> np.ndarray:
    """Return ``prefix | bucket`` for n-grams starting in the first ``len(prefixes)`` characters."""
    code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
    size = len(prefixes)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    code_points = code_points * is_letter + np.uint32(1)
    hashes = np.zeros(size, np.uint32)
    is_valid = is_letter[:size]
    keys = []
    for offset in range(MAX_ORDER):
        hashes = (hashes ^ code_points[offset : offset + size]) * _HASH_MULTIPLIER
        # A valid n-gram contains a letter and has spaces only in its first or last position.
        if offset == 1:
            is_valid = is_valid | is_letter[1 : 1 + size]
        elif offset > 1:
            is_valid = is_valid & is_letter[offset - 1 : offset - 1 + size]
        keys.append((prefixes | hashes >> (32 - bits)).compress(is_valid))
    return np.concatenate(keys)
