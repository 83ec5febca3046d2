"""Start and manage checkpointed streaming queries.

On restart, Spark replays the last micro-batch with the same rows and batch ID. The jobs are
idempotent: sinks accept each batch label once, and the table a batch was computed from is
committed last, so a replay either produces the same rows or is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from galeworks.sources.batches import Batch
from galeworks.sources.files import Folder

PROGRESS_INTERVAL = "10 seconds"

BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class Job:
    """A running streaming query with lifecycle callbacks.

    :func:`finish` calls ``meanwhile`` periodically while the query runs and ``at_end`` after it
    completes.
    """

    query: StreamingQuery
    meanwhile: Callable[[], None] = lambda: None
    at_end: Callable[[], None] = lambda: None


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    live: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch of ``stream_df``, resuming from ``checkpoint``.

    A ``live`` stream triggers every ten seconds until stopped. Otherwise, the stream terminates
    after processing the input that was available when it started.
    """
    stream_id = Folder(stream_df.sparkSession, checkpoint).remember(
        "stream.json", lambda: uuid.uuid4().hex
    )
    trigger = {"processingTime": PROGRESS_INTERVAL} if live else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: handler(df, Batch(stream_id, batch_id))
        )
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def finish(*jobs: StreamingQuery | Job) -> None:
    """Wait for all jobs to complete. If one fails, stop the others and raise its error."""
    running = [job if isinstance(job, Job) else Job(job) for job in jobs]
    try:
        while running:
            for job in list(running):
                if job.query.awaitTermination(1):
                    running.remove(job)
                    job.at_end()
                else:
                    job.meanwhile()
    finally:
        stop(*jobs)


def stop(*jobs: StreamingQuery | Job) -> None:
    """Stop the jobs that are still running."""
    for job in jobs:
        (job.query if isinstance(job, Job) else job).stop()
