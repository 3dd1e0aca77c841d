"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input
schema, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from peerlens.llm import decontamination, jaccard, language, packing, repeats
from peerlens.llm.queries import PACKING_VOCABULARY
from peerlens.llm.tokenizing import resolve_tokenizer_path
from peerlens.queries.inputs import table
from peerlens.runtime import RollingCheckpoint, ensure_min_partitions

# Fifty words of prose take about 300 bytes, while a boilerplate line rarely reaches 100.
MIN_REPEATED_PASSAGE_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or gets a low-confidence prediction.

    The language model is trained on rows with a ``lang`` label and applied to all rows.
    Duplicate rows are kept or dropped together.
    """
    docs = ensure_min_partitions(docs, "doc_id")
    return language.filter_by_language(docs, language.LanguageModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of near-duplicates.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Texts without
    words match nothing and are kept. Rows with a null id are dropped.
    """
    return jaccard.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, and drop documents that become empty.

    Null, empty and short texts are unchanged. Longer duplicate rows match each other in full, so
    all copies are dropped.
    """
    return repeats.strip_repeats(
        ensure_min_partitions(docs, "doc_id"), MIN_REPEATED_PASSAGE_BYTES
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table in ``sf_dir``.

    The previous stage may have truncated an item, so its first or last 16 words count as a match.
    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    items = decontamination.with_prefixes_and_suffixes(
        table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(
        ensure_min_partitions(docs, "doc_id"), items
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, checksum, sequence and offset.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    pieces = packing.tokenize_into_pieces(
        ensure_min_partitions(docs, "doc_id"),
        resolve_tokenizer_path(PACKING_VOCABULARY),
    )
    return packing.assign_to_sequences(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", strip_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet on shared storage and deleted once the next
    checkpoint is written.
    """
    docs = table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
