"""Append-mode sinks with checkpoints: each result row is written exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


# Windows and alerted trips are few however many rides there are, and every part of
# the state costs each micro-batch a task.
STATE_PARTITIONS = 8


def start_append(stream: DataFrame, path: str | None, checkpoint: str, fmt: str = "parquet",
                 available_now: bool = False, processing_time: str | None = None,
                 query_name: str | None = None, options: dict[str, str] | None = None,
                 state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start ``stream`` in append mode to a folder (or ``console``).

    The checkpoint records committed micro-batches, so a restart over the same
    checkpoint and sink neither loses nor repeats rows; the file sink's own log
    keeps half-written batches invisible to readers. The first start of a checkpoint
    fixes the number of parts in which a stateful stream keeps its state.
    """
    writer = (stream.writeStream.outputMode("append").format(fmt)
              .option("checkpointLocation", checkpoint))
    if fmt == "console":
        writer = writer.option("truncate", False)
    elif path is not None:
        writer = writer.option("path", path)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    conf, shuffles = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(shuffles)
    conf.set(shuffles, state_partitions)  # a query keeps the settings that it was started with
    try:
        return writer.start()
    finally:
        conf.set(shuffles, before)


def run_until_done(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   state_partitions: int = STATE_PARTITIONS) -> None:
    """Process everything available now, then stop; raises if the query fails."""
    query = start_append(stream, path, checkpoint, fmt=fmt, available_now=True,
                         state_partitions=state_partitions)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def watch(queries: list[StreamingQuery], every_seconds: float = 1.0) -> None:
    """Wait until all queries have ended. If one fails, stop the others and raise its error."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(every_seconds)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def read_sink(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The committed rows of a file sink (its log hides uncommitted files)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
