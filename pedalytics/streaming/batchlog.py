"""Exactly-once publishing from ``foreachBatch``.

Structured Streaming may run a micro-batch's ``foreachBatch`` function more
than once (after a failure or restart). :class:`BatchLog` makes its output
idempotent without deleting or overwriting anything:

* each run of batch ``b`` writes into a fresh attempt folder;
* when all of its writes succeed it records a commit marker for ``b``,
  naming that folder;
* a batch that already has a marker is skipped;
* readers read only committed attempt folders.

An attempt that failed half-way leaves an uncommitted folder that no reader
ever sees. Markers are tiny JSON files written with the DataFrame writer, so
any shared file system that Spark can write works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.sources.sinks import _exists, file_system


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/batch={batch_id:012d}"

    def committed(self, batch_id: int) -> bool:
        return _exists(self.spark, self._marker(batch_id))

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.root}/attempts/{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def commit(self, batch_id: int, attempt: str) -> None:
        self.spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string") \
            .coalesce(1).write.mode("errorifexists").json(self._marker(batch_id))

    def attempts(self) -> list[tuple[int, str]]:
        """(batch_id, attempt folder) of every committed batch, in batch order."""
        if not _exists(self.spark, f"{self.root}/_commits"):
            return []
        rows = (self.spark.read.schema("batch_id long, attempt string")
                .json(f"{self.root}/_commits").orderBy("batch_id").collect())
        return [(r.batch_id, r.attempt) for r in rows]

    def read(self, name: str, schema) -> DataFrame:
        """Union of dataset ``name`` over all committed attempts."""
        paths = [f"{a}/{name}" for _, a in self.attempts() if _exists(self.spark, f"{a}/{name}")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, name: str, schema, before: int | None = None) -> DataFrame:
        """Dataset ``name`` of the last committed batch, or of the one just before batch ``before``.

        Every batch must write it. Only one marker is read.
        """
        if before is not None:
            last = self._marker(before - 1)
        else:
            fs, folder = file_system(self.spark, f"{self.root}/_commits")
            names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
            last = f"{self.root}/_commits/{max(names)}" if names else None
        if last is None or not _exists(self.spark, last):
            return self.spark.createDataFrame([], schema)
        attempt = self.spark.read.schema("attempt string").json(last).first().attempt
        return self.spark.read.schema(schema).parquet(f"{attempt}/{name}")


def table_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet table (a file or a folder that files are added to) read as a stream.

    Files are taken oldest first. A single file is streamed from its folder
    with a filter on its name, since the file source watches folders.
    """
    r = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    fs, p = file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)


def with_row_key(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Add ``row_key``: a hash of every column, equal exactly for repeated rows."""
    cols = cols or df.columns
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return df.withColumn("row_key", F.sha2(F.concat_ws("\u0001", *parts), 256))
