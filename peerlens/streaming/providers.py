"""Streaming job that updates the cleaned provider table as billing records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from peerlens.operators.cleaning import parse_providers, with_provider_id
from peerlens.operators.ordering import first_per_key
from peerlens.schema import KEY, ROW_ORDER
from peerlens.sources.tables import write_batch
from peerlens.streaming.sinks import UpsertTable, no_rows, start


def start_cleaning(
    billing: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert streamed raw records, keeping each provider's first in file order even if it arrives late.

    Records without a provider ID are quarantined under ``without_id``.
    """
    table = _open_upsert_table(billing.sparkSession, output_dir)
    table.create(_to_provider_updates(no_rows(billing)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        missing_id_df = with_provider_id(batch_df).filter(isnull(KEY)).drop(KEY)
        write_batch(missing_id_df, f"{output_dir}/without_id/batch={batch_id}")
        table.upsert(_to_provider_updates(batch_df), batch_id)

    return start(billing.writeStream.foreachBatch(process_batch), output_dir, interval)


def read_providers(spark: SparkSession, output_dir: str) -> DataFrame:
    return _open_upsert_table(spark, output_dir).read().drop(ROW_ORDER)


def _deduplicate_providers(records: DataFrame) -> DataFrame:
    return first_per_key(records, KEY, ROW_ORDER)


def _to_provider_updates(billing: DataFrame) -> DataFrame:
    return parse_providers(
        _deduplicate_providers(with_provider_id(billing).filter(isnotnull(KEY)))
    )


def _open_upsert_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/table", _deduplicate_providers)
