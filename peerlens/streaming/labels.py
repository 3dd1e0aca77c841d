"""Streaming job that updates provider labels as exclusion entries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, min_by
from pyspark.sql.streaming import StreamingQuery

from peerlens.operators.cleaning import parse_exclusions
from peerlens.schema import KEY, LABEL, ROW_ORDER, WATCHLIST_KEY
from peerlens.streaming.sinks import UpsertTable, no_rows, start

_ENTRY_COLUMNS = ("exclusion_type", "exclusion_date", "reinstatement_date")


def start_labeling(
    exclusions: DataFrame,
    provider_ids: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert streamed raw exclusions into a label table seeded with the distinct ``provider_ids``.

    Each provider's details come from its first entry in the list, regardless of arrival order.
    """
    table = _open_upsert_table(provider_ids.sparkSession, output_dir)
    initial_labels = provider_ids.selectExpr(KEY, "true AS bills", "0L AS n_entries")
    table.create(
        _to_label_updates(no_rows(exclusions)).unionByName(
            initial_labels, allowMissingColumns=True
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_aggregate_by_provider(_to_label_updates(batch_df)), batch_id)

    return start(
        exclusions.writeStream.foreachBatch(process_batch), output_dir, interval
    )


def read_labels(spark: SparkSession, output_dir: str) -> DataFrame:
    providers = _open_upsert_table(spark, output_dir).read().filter("bills")
    return providers.selectExpr(
        KEY, f"int(n_entries > 0) {LABEL}", "n_entries", *_ENTRY_COLUMNS
    )


def _to_label_updates(exclusions: DataFrame) -> DataFrame:
    return parse_exclusions(exclusions).selectExpr(
        f"{WATCHLIST_KEY} AS {KEY}",
        "false AS bills",
        "1L AS n_entries",
        ROW_ORDER,
        *_ENTRY_COLUMNS,
    )


def _aggregate_by_provider(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY).agg(
        bool_or("bills").alias("bills"),
        F.sum("n_entries").alias("n_entries"),
        F.min(ROW_ORDER).alias(ROW_ORDER),
        *(min_by(name, ROW_ORDER).alias(name) for name in _ENTRY_COLUMNS),
    )


def _open_upsert_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/table", _aggregate_by_provider)
