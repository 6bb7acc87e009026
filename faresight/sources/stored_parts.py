"""A Parquet table in parts, of which each load rewrites only those that it touches.

    location/00000001-history/part=2025-03-03/...
    location/00000002-feed/part=2025-03-03/...

A load is a folder that Spark marks as complete once all of it is written. The newest complete load
that holds a part holds its current rows; what a failed load left behind is never read, and no
file is ever deleted. A load is known by its name, so one that is repeated after a failure counts once.
A location has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

PART = "part"
_FILLER = "_filler"


class StoredParts:
    """The table at ``location``, with rows of ``schema`` (a DDL string)."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self.spark, self.location = spark, location.rstrip("/")
        self.schema = StructType.fromDDL(schema)

    def _folders(self, path: str) -> list[str]:
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def loads(self) -> dict[str, str]:
        """Folders of the complete loads by name, oldest first."""
        folders = [f for f in self._folders(self.location) if "-" in f]
        return {f.split("-", 1)[1]: f"{self.location}/{f}" for f in folders if "_SUCCESS" in self._folders(f"{self.location}/{f}")}

    def parts(self) -> dict[str, str]:
        """The folder that holds each part's current rows."""
        return {f.split("=", 1)[1]: f"{load}/{f}" for load in self.loads().values() for f in self._folders(load) if f.startswith(f"{PART}=")}

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The current rows, of some parts or of all."""
        held = self.parts()
        paths = [path for part, path in held.items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields, StructField(_FILLER, BooleanType())])
        return self.spark.read.schema(stored).parquet(*paths).where(F.col(_FILLER).isNull()).drop(_FILLER)

    def replace(self, rows: DataFrame, part: Column, load: str, emptied: list[str] | None = None) -> None:
        """Store ``rows`` as the new and whole content of every part they belong to, and nothing for the parts ``emptied``.

        ``part`` gives a row's part as text fit for a folder name. Does nothing if ``load`` is stored already.
        """
        if load in self.loads():
            return
        numbers = [int(f.split("-", 1)[0]) for f in self._folders(self.location) if "-" in f]
        rows = rows.select(*(F.col(f.name).cast(f.dataType) for f in self.schema.fields), F.lit(None).cast("boolean").alias(_FILLER), part.alias(PART))
        # a filler row stands for a part without rows, whose older rows would else come back
        if emptied:
            fillers = self.spark.createDataFrame([(True, p) for p in emptied], f"{_FILLER} boolean, {PART} string")
            rows = rows.unionByName(fillers, allowMissingColumns=True)
        # ranges within a part, so that a part with most of the rows is written by many tasks
        rows = rows.repartitionByRange(PART, self.schema.fields[0].name)
        rows.write.partitionBy(PART).parquet(f"{self.location}/{max(numbers, default=0) + 1:08d}-{load}")
