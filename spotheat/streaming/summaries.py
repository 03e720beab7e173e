"""Incremental updates to summary tables from facts that may arrive late or out of order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from spotheat.jobs.updates import Selection
from spotheat.operators.scaling import checkpoint
from spotheat.session import run_concurrently
from spotheat.sources.layout import conform_to_schema
from spotheat.sources.warehouse import Draft, Warehouse
from spotheat.tables import Table


def append_and_summarize(
    warehouse: Warehouse,
    fact_table: Table,
    new_facts_df: DataFrame,
    summary_table: Table,
    summarize: Callable[[DataFrame], DataFrame],
) -> list[Draft]:
    """Append a batch to the fact table and recompute the affected summary rows.

    A summary row is affected if it matches a new fact on the summary key columns present in the fact table.
    Both tables must be partitioned by those columns. Only the affected keys are re-aggregated and only
    their summary slices are rewritten, regardless of the history size or how late the facts arrive.
    """
    new_facts_df = checkpoint(conform_to_schema(new_facts_df, fact_table))
    affected = Selection(
        warehouse,
        new_facts_df.select(
            [col for col in summary_table.key if col in fact_table.columns]
        ),
    )
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(fact_table, new_facts_df),
        lambda: affected.replace(
            summary_table, summarize(affected.read(fact_table).union(new_facts_df))
        ),
    )
