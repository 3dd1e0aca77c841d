"""Store a tokenised corpus as shard files, each holding one compressed wavelet matrix.

A shard supports reading whole documents, random access by position, and counting or locating a
token id. The ``shards`` table is the manifest that lists the files in order. It is written last, so
a directory without it is an incomplete write.

File layout (little-endian): ``MAGIC``; the document, distinct id and token counts; then a single
Zstandard frame containing the document ids, their offsets, the bit planes and the alphabet.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from peerlens.llm import arrays
from peerlens.llm.storage import create_file, open_file, settle
from peerlens.llm.tokenizing import END_ID, ID_DTYPE, Encoder
from peerlens.llm.wavelet import BitPlane, WaveletMatrix
from peerlens.runtime import get_shuffle_partitions, create_small_df
from peerlens.sources.files import create_empty_dir, qualify_path
from peerlens.sources.tables import read_table

MAGIC = b"WAVELET1"
SHARD_TOKENS = 2**21
_HEADER_FORMAT = "<8sQQQ"
_WRITTEN_FILE_SCHEMA = pa.schema(
    {"file": pa.string(), "task": pa.int32(), "n_tokens": pa.int64()}
)


class Shard(NamedTuple):
    """A range of consecutive documents: their ids, token offsets within the shard, and tokens."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        alphabet = self.tokens.alphabet
        planes = [plane.blocks for plane in self.tokens.planes]
        sections = [
            self.doc_ids.astype("<i8"),
            self.offsets.astype("<i8"),
            *planes,
            alphabet,
        ]
        body = b"".join(section.tobytes() for section in sections)
        header = struct.pack(
            _HEADER_FORMAT, MAGIC, len(self.doc_ids), len(alphabet), len(self.tokens)
        )
        return header + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        if not content.startswith(MAGIC):
            raise ValueError("Not a token shard")
        _, n_docs, n_distinct, n_tokens = struct.unpack_from(_HEADER_FORMAT, content)
        body = np.frombuffer(
            zstandard.decompress(content[struct.calcsize(_HEADER_FORMAT) :]), np.uint8
        )
        section_ends = [
            8 * n_docs,
            8 * (2 * n_docs + 1),
            len(body) - ID_DTYPE.itemsize * n_distinct,
        ]
        doc_ids, offsets, words, alphabet = np.split(body, section_ends)
        words = words.view("<u8").reshape(-1, BitPlane.n_words(n_tokens))
        tokens = WaveletMatrix(
            alphabet.view(ID_DTYPE), [BitPlane(w, n_tokens) for w in words]
        )
        return cls(doc_ids.view("<i8"), offsets.view("<i8"), tokens)

    def describe(
        self, positions: np.ndarray, shard_start: int
    ) -> dict[str, np.ndarray]:
        """Map shard positions to corpus positions, document ids and offsets within the document."""
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": shard_start + positions,
            "doc_id": self.doc_ids[doc_indices],
            "offset": positions - self.offsets[doc_indices],
        }


@dataclass(frozen=True)
class TokenStore:
    """A directory of token shards. Each query runs as a Spark job over the relevant files."""

    folder: str
    shards: DataFrame

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int = END_ID,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Encode ``text`` and write it in ascending ``doc_id`` order to a new or empty directory.

        Null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written,
        ordered by text, and rows with a null id are dropped. Documents are never split, so one
        longer than ``shard_tokens`` gets its own file. Empty input produces a store with no shard
        files. Other columns are ignored.
        """
        spark = docs.sparkSession
        folder = create_empty_dir(spark, folder)
        encoder = Encoder(spark, tokenizer_path, end_id)
        written_files = settle(
            docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
            .dropna()
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                partial(_write_task, encoder, folder, shard_tokens),
                arrays.to_spark_schema(_WRITTEN_FILE_SCHEMA),
            )
        )
        _with_token_offsets(written_files).write.parquet(f"{folder}/shards")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        shards = read_table(spark, f"{folder}/shards", "list of token shards")
        return cls(qualify_path(spark, folder), shards)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, corpus offset ``start``, ``n_tokens`` and packed 32-bit ``ids``."""

        def read_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": arrays.pack(shard.tokens.decode(), shard.offsets),
            }

        return self._scan(
            self.shards,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the tokens at corpus positions ``[start, end)``, reading only shards in range."""

        def read_range(shard: Shard, shard_start: int) -> Iterator[dict]:
            shard_positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(shard.tokens))
            )
            for positions in np.array_split(
                shard_positions, len(shard_positions) // arrays.SLICE_ROWS + 1
            ):
                ids = shard.tokens.access(positions).astype(np.int64)
                yield shard.describe(positions, shard_start) | {"token_id": ids}

        shards = self.shards.filter(f"start < {end:d} AND start + n_tokens > {start:d}")
        return self._scan(
            shards, read_range, "position long, doc_id long, offset long, token_id long"
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the corpus count ``n`` per ``token_id``, via two rank queries per plane and shard."""
        token_ids = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: Shard, _: int) -> Iterator[dict]:
            counts = np.fromiter(map(shard.tokens.count, token_ids), np.int64)
            yield {"token_id": token_ids, "n": counts}

        shard_counts = self._scan(self.shards, count_in_shard, "token_id long, n long")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every corpus ``position`` of a token, with ``doc_id`` and document ``offset``."""

        def find_in_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            yield shard.describe(shard.tokens.find(token_id), shard_start)

        return self._scan(
            self.shards, find_in_shard, "position long, doc_id long, offset long"
        )

    def _scan(
        self,
        shards: DataFrame,
        query_shard: Callable[[Shard, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        folder = self.folder

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for filename, shard_start in arrays.batches_to_rows(batches):
                with open_file(f"{folder}/{filename}") as stream:
                    shard = Shard.from_bytes(stream.read())
                yield from map(pa.record_batch, query_shard(shard, shard_start))

        n_partitions = get_shuffle_partitions(shards.sparkSession)
        return (
            shards.select("file", "start")
            .repartition(n_partitions, "file")
            .mapInArrow(scan_partition, schema)
        )


def _write_task(
    encoder: Encoder, folder: str, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition as shards. File names are deterministic, so retries are idempotent."""
    partition_id = TaskContext.get().partitionId()
    written_files = []
    for shard_index, documents in enumerate(
        _shard_documents(encoder, shard_tokens, batches)
    ):
        ids, offsets = arrays.unpack(documents["ids"], ID_DTYPE)
        shard = Shard(documents["doc_id"].to_numpy(), offsets, WaveletMatrix.of(ids))
        filename = f"tokens-{partition_id:07d}-{shard_index:05d}.wavelet"
        with create_file(f"{folder}/{filename}") as stream:
            stream.write(shard.to_bytes())
        written_files.append((filename, partition_id, len(ids)))
    return arrays.rows_to_batches(written_files, _WRITTEN_FILE_SCHEMA)


def _shard_documents(
    encoder: Encoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    pending: list[pa.Table] = []
    for batch in arrays.slice_batches(batches, "text"):
        ids = arrays.pack(*encoder.encode(batch["text"]))
        documents = pa.concat_tables(
            [*pending, pa.table({"doc_id": batch["doc_id"], "ids": ids})]
        )
        spans = arrays.split_by_size(
            arrays.unpack(documents["ids"], ID_DTYPE)[1], shard_tokens
        )
        shards = [documents.slice(start, end - start) for start, end in spans]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _with_token_offsets(written_files: DataFrame) -> DataFrame:
    """Add each file's starting token offset. Only one total per task is collected and broadcast."""
    task_totals = dict(sorted(written_files.groupBy("task").sum("n_tokens").collect()))
    offset_rows = list(
        zip(task_totals, arrays.lengths_to_offsets(list(task_totals.values())).tolist())
    )
    task_starts = create_small_df(
        written_files.sparkSession, offset_rows, "task int, task_start long"
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("file"))
    start = col("task_start") + running_total - col("n_tokens")
    joined = written_files.join(broadcast(task_starts), "task")
    return joined.select("file", start.alias("start"), "n_tokens")
