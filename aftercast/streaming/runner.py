"""Running a batch handler over a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchHandler = Callable[[DataFrame, str], None]


def run_stream(
    rows: DataFrame, handle: BatchHandler, checkpoint: str, every: str | None = None
) -> None:
    """Give ``handle`` each micro-batch and its name, which stays the same if the batch is replayed.

    The stream resumes from ``checkpoint``, handles what has arrived and stops. With ``every``, an interval
    such as "10 minutes", it keeps running instead.
    """
    context = rows.sparkSession.sparkContext

    def on_batch(batch: DataFrame, number: int) -> None:
        # The id lives in the checkpoint, so a new checkpoint's batches are not mistaken for finished ones.
        handle(batch, f"{context.getLocalProperty('sql.streaming.queryId')}_{number}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = rows.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(**trigger).start().awaitTermination()
