"""Streaming ingestion of raw API response files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from spotheat.operators.responses import get_first_readable_responses
from spotheat.session import set_defaults, run_concurrently
from spotheat.sources.landing import file_tasks, placed_answers, read_once, whole_files
from spotheat.sources.warehouse import Draft, Warehouse, get_partition_labels
from spotheat.streaming.runner import arriving_files, publish_batches
from spotheat.tables import CORRUPT_LINES, FORECAST_RESPONSES, PRICE_RESPONSES

FILES_PER_BATCH = 100_000

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def stream_response_files(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Land raw responses from the ``forecasts`` and ``prices`` subfolders of ``folder`` for an ingest job to load.

    Files must be named as ``read_answer_files`` expects and must appear atomically. Each is opened once, however
    many accumulate, and later reads use Parquet. A backlog is processed up to ``files_per_batch`` files of each
    kind at a time. The price response selected for a run does not depend on arrival order or batch boundaries.
    Files whose path does not identify the request are quarantined.
    """
    # Limit listing parallelism: Spark lists each batch's files again, by default with one task per file.
    set_defaults(
        warehouse.spark,
        {_LISTING_PARALLELISM_SETTING: str(file_tasks(warehouse.spark))},
    )

    def read_file_stream(kind: str) -> DataFrame:
        reader = arriving_files(warehouse.spark).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return whole_files(reader, f"{folder}/{kind}").withColumn("kind", lit(kind))

    def process_batch(batch_df: DataFrame) -> list[Draft]:
        files_df = read_once(batch_df)
        forecasts_df, invalid_forecasts_df = placed_answers(
            files_df.filter("kind = 'forecasts'"), FORECAST_RESPONSES
        )
        prices_df, invalid_prices_df = placed_answers(
            files_df.filter("kind = 'prices'"), PRICE_RESPONSES
        )
        price_partitions = get_partition_labels(PRICE_RESPONSES, prices_df)
        deduped_df = get_first_readable_responses(
            prices_df.union(warehouse.read(PRICE_RESPONSES, price_partitions))
        )
        return run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(FORECAST_RESPONSES, forecasts_df),
            lambda: warehouse.replace(PRICE_RESPONSES, deduped_df, price_partitions),
            lambda: warehouse.merge(
                CORRUPT_LINES, invalid_forecasts_df.union(invalid_prices_df)
            ),
        )

    return publish_batches(
        warehouse,
        "answers",
        read_file_stream("forecasts").union(read_file_stream("prices")),
        process_batch,
        every,
    )
