"""Helpers for inspecting physical plans, shuffle metrics and Parquet compression."""

from __future__ import annotations

import contextlib
import io
import threading

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Mimic large inputs by disabling automatic broadcast joins and shuffle partition coalescing.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# Redirecting stdout needs a lock because all threads share it.
_capture_lock = threading.Lock()


def get_physical_plan(df: DataFrame) -> str:
    with _capture_lock, contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles containing ``column``, including as a nested field."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node_type == "ShuffleExchangeExec"
            and f"{column}:" in node.schema().catalogString()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = node.children()
        return rows_written + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def get_compression_codecs(files: list) -> set[str]:
    return {
        metadata.row_group(0).column(0).compression
        for metadata in map(pq.read_metadata, files)
        if metadata.num_rows
    }
