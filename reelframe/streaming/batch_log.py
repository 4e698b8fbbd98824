"""Exactly-once tables written from Structured Streaming micro-batches.

A streaming job hands each micro-batch to ``foreachBatch``. The writers here
store a batch's rows under ``<table>/batch_id=<n>``, replacing whatever an
earlier attempt of the same batch left there. Because a file source records a
batch's input in its checkpoint before processing it, a batch that is rerun
after a stop or a lost executor has the same input and rewrites the same
folder: no row is lost and none is counted twice.

Readers reduce the log to the current state (latest value per key, sums of
partial counts, ...), each a plain aggregation over the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelframe.sources.tables import is_missing

BATCH_COLUMN = "batch_id"


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_log(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Every stored batch, with its ``batch_id``; empty when nothing was stored yet."""
    full = f"{schema}, {BATCH_COLUMN} BIGINT"
    try:
        return spark.read.schema(full).parquet(table_dir)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], full)


def stream_source(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file or folder read as a stream, oldest files first.

    The schema is taken from the data at start; ``max_files_per_trigger``
    bounds how much one micro-batch reads.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(source))


def as_glob(path: str) -> str:
    """The path as a one-name glob, so the file source takes a single file as well as a folder.

    Without a glob, the file source treats the path as the folder that holds
    the data and refuses a plain file.
    """
    if any(c in path for c in "*?[{"):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}" if name else path


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query: StreamingQuery = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def for_each_batch(df: DataFrame, handle: Callable[[DataFrame, int], None], mode: str = "append") -> DataStreamWriter:
    """A writer that hands each micro-batch to ``handle(batch, batch_id)``."""
    return df.writeStream.outputMode(mode).foreachBatch(handle)
