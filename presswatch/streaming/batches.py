"""Running a stream as a sequence of idempotent micro-batch updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from presswatch.sources.scratch import scratch_scope
from presswatch.sources.warehouse import Warehouse


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    apply_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> None:
    """Run `apply_batch(batch_df, batch_id)` on all available data, or indefinitely at an interval like `1 minute`.

    Progress is saved in `checkpoints/<checkpoint_name>`. A restart may replay the last batch with the same id.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            apply_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.path(f"checkpoints/{checkpoint_name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()
