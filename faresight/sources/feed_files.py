"""The archived feed as replayable files: one file per micro-batch, in batch order.

A file-based stream source turns each file into (part of) a micro-batch and
takes files in modification-time order, so the archive is written with one file
per ``batch_id`` and the files' times are set in batch order. Replaying the
folder reproduces the feed's micro-batches, and a checkpoint over it can be
restarted at any batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_FILE_SCHEMA = "line_id bigint, batch_id bigint, received_at timestamp, value string"

FEED_FILE_SCHEMA_COLUMNS = ("line_id", "batch_id", "received_at", "value")

# Folder level of the archive: one folder (and file) per group of consecutive batches.
FILE_COLUMN = "replay_file"

# Modification times given to replay files: a fixed base plus one second per batch.
_BASE_MTIME_MS = 1_600_000_000_000

# Archive files keep their place however far apart their batches are: the file
# source otherwise skips files older than a week before the newest one.
_MAX_FILE_AGE = "36500d"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def order_files_by_batch(spark: SparkSession, path: str, file_col: str = FILE_COLUMN) -> int:
    """Give each archive file a modification time that increases with its batches.

    Some stores keep their own times whatever they are told. The feed would then be
    replayed out of order, so that is an error.
    """
    jvm, fs = _hadoop_fs(spark, path)
    files = jvm.org.apache.hadoop.fs.Path(f"{path}/{file_col}=*/part-*")
    statuses = fs.globStatus(files)
    stamps = {}
    for status in statuses:
        file_path = status.getPath()
        number = int(file_path.getParent().getName().split("=", 1)[1])
        stamp = _BASE_MTIME_MS + number * 1000
        if status.getModificationTime() != stamp:
            fs.setTimes(file_path, stamp, stamp)
            stamps[file_path.toString()] = stamp
    if stamps:
        for status in fs.globStatus(files):
            name = status.getPath().toString()
            if stamps.get(name, status.getModificationTime()) != status.getModificationTime():
                raise RuntimeError(f"the storage did not keep the time given to {name}, "
                                   "so a stream would not read the archive in order")
    return len(statuses)


def write_batch_files(feed: DataFrame, path: str, batch_col: str = "batch_id",
                      order_cols: tuple[str, ...] = ("line_id",), text_only: bool = False,
                      append: bool = False, batches_per_file: int = 1,
                      write_tasks: int | None = None, whole_batches: bool = True) -> int:
    """Write ``feed`` under ``path`` as one file per batch, in batch order.

    ``batches_per_file`` > 1 puts that many consecutive batches in one file, for
    stateless replays where micro-batch boundaries do not change the result.
    ``text_only`` writes just the ``value`` lines as UTF-8 text (one line per
    row, in batch and line order); otherwise all columns go to Parquet.
    ``append`` adds later batches to an existing archive, as they arrive.
    Without ``whole_batches`` the feed is cut into ranges of equal size, however
    its rows lie in batches, so a busy hour is written by many tasks (to many files
    with the same place in the order). Use it only for stateless replays, where
    a batch may be split across micro-batches.
    Returns the number of files in the archive.
    """
    spark = feed.sparkSession
    tasks = write_tasks or spark.sparkContext.defaultParallelism * 4
    number = F.floor(F.col(batch_col) / F.lit(batches_per_file)).cast("long")
    rows = feed.withColumn(FILE_COLUMN, number)
    if whole_batches:
        rows = rows.repartition(tasks, FILE_COLUMN)
    else:
        ranges = [write_tasks] if write_tasks else []
        rows = rows.repartitionByRange(*ranges, batch_col, *order_cols)
    rows = rows.sortWithinPartitions(FILE_COLUMN, batch_col, *order_cols)
    rows = rows.select("value", FILE_COLUMN) if text_only else rows
    writer = rows.write.mode("append" if append else "errorifexists").partitionBy(FILE_COLUMN)
    if text_only:
        writer.text(path)
    else:
        writer.parquet(path)
    return order_files_by_batch(spark, path)


def read_batch_files(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream a Parquet archive written by ``write_batch_files``, files in batch order.

    With one batch per file, ``files_per_trigger=1`` replays exactly one feed
    batch per micro-batch.
    """
    return (spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", _MAX_FILE_AGE)
            .schema(FEED_FILE_SCHEMA).parquet(path).select(*FEED_FILE_SCHEMA_COLUMNS))


def read_line_files(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream a folder of text files as raw lines: one row per line, ``value`` only."""
    return (spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", _MAX_FILE_AGE)
            .format("text").load(path).select(F.col("value")))


def read_socket_lines(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Stream text lines from a TCP socket (not replayable; for live demos only)."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", port).load())
