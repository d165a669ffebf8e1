"""Working data in the shared folder that ``spark.checkpoint.dir`` names.

Jobs cut their lineage by writing a table there. Unlike cached blocks it outlives a lost executor,
and unlike a checkpoint it tells the optimizer its true size, which decides what gets broadcast.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mealgrid.sources.files import ManagedFolder

_application_folders: dict[str, ManagedFolder] = {}
_temporary_tables: ContextVar[list["WorkTable"] | None] = ContextVar(
    "temporary_tables", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a uniquely named folder in this application's scratch space."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders.setdefault(
            app_id, ManagedFolder(spark, _get_scratch_root(spark), "mealgrid")
        )
    return ManagedFolder(spark, _application_folders[app_id].path, purpose)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch data. DataFrames that still read from it become unusable."""
    folder = _application_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()


def write_and_measure(
    frame: DataFrame, path: str, **measures: str
) -> tuple[DataFrame, dict]:
    """Write a new Parquet table; return a DataFrame that reads it and the values of the given SQL aggregates.

    The aggregates are observed during the write, so they need no extra pass over the data.
    """
    observation = Observation() if measures else None
    if observation:
        frame = frame.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
        )
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), (
        observation.get if observation else {}
    )


class WorkTable:
    """A DataFrame eagerly materialized to scratch storage; ``rows`` reads it back.

    Each keyword argument is a SQL aggregate whose result is stored under the same name in ``measured``.
    """

    def __init__(self, frame: DataFrame, **measures: str):
        self._folder = new_scratch_folder(frame.sparkSession, "work")
        if (temporary_tables := _temporary_tables.get()) is not None:
            temporary_tables.append(self)
        self.rows, self.measured = write_and_measure(
            frame, self._folder.path, **measures
        )

    def discard(self) -> None:
        """Delete the table's files. Call only when ``rows`` is no longer needed."""
        self._folder.remove()


def materialize(
    frame: DataFrame, *, into: ManagedFolder | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it can be reused without recomputation.

    To retain some of the files, pass a folder as ``into``. The output is then partitioned by the
    ``by`` columns, and the caller is responsible for deleting the folder.
    """
    if into is None:
        return WorkTable(frame).rows
    frame.write.partitionBy(*by).parquet(into.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(into.path)


@contextmanager
def temporary() -> Iterator[None]:
    """Delete the work tables created in this context on exit. Intended for steps that save their own output."""
    tables: list[WorkTable] = []
    token = _temporary_tables.set(tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for table in tables:
            table.discard()
