"""Queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, posexplode

from peerlens.functions.arithmetic import double_array
from peerlens.llm import (
    decontamination,
    jaccard,
    licenses,
    neighbours,
    packing,
    repeats,
    warc,
)
from peerlens.llm.candidate_blocks import CandidateBlocks
from peerlens.llm.code_index import CodeIndex
from peerlens.llm.hard_negatives import mine_hard_negatives
from peerlens.llm.language import LanguageModel, identify_languages
from peerlens.llm.storage import materialize
from peerlens.llm.token_counts import count_tokens
from peerlens.llm.token_store import TokenStore
from peerlens.llm.tokenizing import resolve_tokenizer_path
from peerlens.llm.vectors import quantise
from peerlens.llm.whitening import Whitening
from peerlens.queries.inputs import table
from peerlens.runtime import new_scratch_path, ensure_min_partitions

PACKING_VOCABULARY = "byte_bpe_50k.json"
STORE_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(table(spark, data_dir, "documents"), "doc_id")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its position."""
    benchmark_df = table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents(spark, data_dir), benchmark_df)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and their most restrictive category."""
    return licenses.scan_licenses(documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = documents(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 5 = 0")
    predictions_df = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    pieces = packing.tokenize_into_pieces(
        documents(spark, data_dir), resolve_tokenizer_path(PACKING_VOCABULARY)
    )
    return packing.assign_to_sequences(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each whose id is a multiple of 100."""
    embeddings = table(spark, data_dir, "embeddings")
    index = CodeIndex.write(embeddings, new_scratch_path(spark))
    return neighbours.search(index, embeddings.filter("vec_id % 100 = 0"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return per-document stats and the remaining ``text``.

    The digest covers the remaining bytes. In ``text``, truncated UTF-8 characters are replaced.
    """
    return repeats.remove_repeats(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS text",
        "spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files and return the records read back from them."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(table(spark, data_dir, "pages"), archive_dir)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return warc.resolve_revisits(warc.read_records(spark, archive_dir).select(*columns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard.find_similarity_groups(
        table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to shard files and return the documents read back from them."""
    docs = table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(STORE_VOCABULARY)
    store = TokenStore.write(docs, new_scratch_path(spark), tokenizer_path)
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    counts_df = count_tokens(
        documents(spark, data_dir), resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (anchor, positive, hard negative) training triples from the embeddings table."""
    return training_triples(table(spark, data_dir, "embeddings"))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine all vectors for positives and hard negatives, using ids divisible by 50 as anchors."""
    candidates = CandidateBlocks.write(
        embeddings, new_scratch_path(embeddings.sparkSession)
    )
    return mine_hard_negatives(candidates, embeddings.filter("vec_id % 50 = 0"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project quantised vectors onto the top four whitened components, fitted on distinct vectors.

    ``deviation`` is ``n`` squared times the squared distance to the mean, or null on long overflow.
    """
    quantised = quantise(col("embedding")).alias("embedding")
    vectors_df = materialize(
        table(spark, data_dir, "embeddings").select("vec_id", quantised)
    )
    vectors_df = vectors_df.filter("embedding IS NOT NULL")
    distinct_df = materialize(vectors_df.select("embedding").distinct())
    model = Whitening.fit(distinct_df, n_components=4)
    diffs = "zip_with(embedding, sums, (x, s) -> try_subtract(try_multiply(zeroifnull(x), n), s))"
    sum_sq = f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    sums = double_array(model.sums).try_cast("array<long>")
    return (
        vectors_df.withColumns({"n": lit(model.n).cast("long"), "sums": sums})
        .withColumns(
            {"deviation": expr(sum_sq), "place": model.whitened(col("embedding"))}
        )
        .select("*", posexplode("place").alias("i", "whitened"))
        .select(
            "vec_id",
            expr("i + 1 AS component"),
            "n",
            "deviation",
            "whitened",
            get(double_array(model.explained), "i").alias("explained"),
            lit(model.identity_error(distinct_df)).alias("identity_error"),
        )
    )
