"""Base class for jobs that update stored tables incrementally from batch or streaming input."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mealgrid.loads.store import Batch, Store, StoredTable
from mealgrid.sources import files, scratch


def expand_to_adjacent_dates(dates: Iterable[date]) -> set[date]:
    """Return each date along with its previous and next day, for logic that spans midnight."""
    ordinals = {day.toordinal() + offset for day in dates for offset in (-1, 0, 1)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


class IncrementalJob(ABC):
    """Base class for a job that merges batches of new rows into a set of stored tables.

    Jobs must accept arbitrarily late data, so no watermark could ever expire their state. State is
    therefore kept in tables rather than executor memory, and each batch reads only the part it affects.
    """

    tables: tuple[StoredTable, ...]
    batches_per_snapshot = 7

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.store = Store(
            spark, output_dir or scratch.new_scratch_folder(spark, "store").path
        )

    @abstractmethod
    def merge(self, rows: DataFrame, batch: Batch) -> None:
        """Write the inserts and updates produced by ``rows`` to ``batch``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from the stored tables."""

    def once(self, label: str, write_batch: Callable[[Batch], object]) -> None:
        """Call ``write_batch`` on a new batch unless this label is already committed, then compact if needed."""
        if label not in self.store.labels():
            with scratch.temporary(), self.store.new_batch(label) as batch:
                write_batch(batch)
        self.store.compact(self.tables, self.batches_per_snapshot)

    def apply(self, rows: DataFrame, label: str | None = None) -> None:
        """Merge a batch of rows, unless a batch with this label has already been merged.

        Omit the label only if the job's merge is idempotent.
        """
        self.once(label or uuid.uuid4().hex, lambda batch: self.merge(rows, batch))

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start merging micro-batches, at an interval such as ``"5 minutes"`` or until available data is processed.

        A micro-batch that Spark replays after a restart keeps its batch id, so it is merged exactly once.
        """
        checkpoint = f"{self.store.folder}/_stream"
        if "stream-0" in self.store.labels() and not files.exists(
            self.store.spark, checkpoint
        ):
            raise FileNotFoundError(
                f"{checkpoint} is gone, so new batches could not be told from merged ones"
            )
        writer = stream.writeStream.foreachBatch(
            lambda rows, batch_id: self.apply(rows, f"stream-{batch_id}")
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def catch_up(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Merge all unprocessed stream data and return the result. With ``trigger_interval``, run until stopped."""
        self.follow(stream, trigger_interval).awaitTermination()
        return self.result()
