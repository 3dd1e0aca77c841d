"""Streaming job that validates incoming uploads and maintains daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from peerlens.functions.parsing import utc_date
from peerlens.sources.tables import write_batch
from peerlens.sources.uploads import inspect_uploads
from peerlens.streaming.sinks import UpsertTable, no_rows, start

# Maps each daily count column to the SQL expression for one upload's contribution.
_COUNT_EXPRS = {
    "n_uploads": "1L",
    "n_accepted": "bigint(status = 'accepted')",
    "n_rejected": "bigint(status = 'rejected')",
    "n_empty": "bigint(status = 'empty')",
    "n_records": "if(status = 'accepted', n_records, 0L)",
}


def start_ingestion(
    uploads: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count deduplicated uploads by UTC upload date, and write unaccepted ones to ``quarantine``.

    Duplicates can arrive arbitrarily late, so there is no watermark. State holds one row per upload.
    """
    table = _open_upsert_table(uploads.sparkSession, output_dir)
    table.create(_count_by_day(inspect_uploads(no_rows(uploads))))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            invalid_df = batch_df.filter("status != 'accepted'")
            write_batch(invalid_df, f"{output_dir}/quarantine/batch={batch_id}")
            table.upsert(_count_by_day(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    deduplicated_df = _deduplicate_uploads(inspect_uploads(uploads).drop("n_overlong"))
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        process_batch
    )
    return start(writer, output_dir, interval)


def read_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return _open_upsert_table(spark, output_dir).read()


def _deduplicate_uploads(validation_results: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    A streaming ``dropDuplicates`` would send all duplicates of an upload to one task. An aggregation
    combines them before the shuffle, and all rows in a micro-batch share one ``current_timestamp``.
    """
    return (
        validation_results.withColumn("batch_time", current_timestamp())
        .groupBy(*validation_results.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _count_by_day(validation_results: DataFrame) -> DataFrame:
    count_cols = (F.expr(f"{expr} AS {name}") for name, expr in _COUNT_EXPRS.items())
    upload_day = utc_date(col("uploaded_at")).alias("upload_day")
    return _sum_counts(validation_results.select(upload_day, "slot", *count_cols))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("upload_day", "slot").agg(
        *(F.sum(name).alias(name) for name in _COUNT_EXPRS)
    )


def _open_upsert_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/table", _sum_counts)
