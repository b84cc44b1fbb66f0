"""Base class for streaming jobs, defining their directory layout and lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skylattice.sources.files import list_directory

_CHECKPOINT_DIR = "checkpoint"


@contextmanager
def held_in_memory(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist ``batch`` within the context so multiple actions read its files only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """A restartable job that stores its checkpoint and tables under ``folder``.

    After a stop or crash, a new job on the same folder resumes from the checkpoint. Spark replays
    the unfinished batch with the same rows and batch ID, so ``store`` must be idempotent.
    The checkpoint and tables must stay in sync: keep, move or delete the folder as a whole.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        contents = list_directory(self.spark, self.folder)
        if contents and _CHECKPOINT_DIR not in contents:
            # Batch IDs would restart at 0, so new batches would be skipped as already committed.
            raise RuntimeError(
                f"{self.folder} is not empty but has no checkpoint to resume from"
            )
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/{_CHECKPOINT_DIR}")
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream; the resulting micro-batches are passed to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""
