"""Writing results.

Jobs never overwrite or delete a location they were given: every write goes
to a folder that does not exist yet (mode ``errorifexists``). Output folders
default to the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach, and can be set with ``pedalytics.output.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "pedalytics.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    return v or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    Uses ``pedalytics.output.dir`` if set, else ``spark.checkpoint.dir``. When
    neither is set and Spark runs in local mode (tests, a laptop), a fresh
    local folder is made and recorded as ``spark.checkpoint.dir``; on a
    cluster an unset folder is an error, since executor-local folders would
    lose data with the executor.
    """
    for key in (OUTPUT_CONF, "spark.checkpoint.dir"):
        v = _conf(spark, key)
        if v:
            return v.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {OUTPUT_CONF} or spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="pedalytics-")
    spark.conf.set("spark.checkpoint.dir", path)
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass
    return path


def new_location(spark: SparkSession, name: str) -> str:
    """A location under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = shared_root(spark)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new location; an existing location is refused."""
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each frame to ``<root>/<name>``; refuses if any target exists."""
    for name in tables:
        if _exists(tables[name].sparkSession, f"{root}/{name}"):
            raise FileExistsError(f"{root}/{name} already exists")
    return {name: write_table(df, f"{root}/{name}", fmt) for name, df in tables.items()}


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write one JSON record per line (nulls written as ``null``)."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path for it.

    It resolves every form in which Spark takes a path, with or without a scheme.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def _write_files(batches: Iterator[pa.RecordBatch], key: str, uri: str, folder: str) -> Iterator[pa.RecordBatch]:
    store, base = fs.FileSystem.from_uri(uri)
    draft = f"{base}/_unfinished/{TaskContext.get().taskAttemptId()}"
    store.create_dir(f"{base}/_unfinished")
    made, done = set(), []

    def manifest() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(done, pa.schema({key: pa.string(), "path": pa.string(), "bytes": pa.int64()}))

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for name, pieces in groupby(rows, itemgetter(0)):
        size = 0
        with store.open_output_stream(draft, compression=None, buffer_size=1 << 16) as out:
            for _, piece in pieces:
                size += out.write(piece) + out.write(b"\n")
        # Some file systems allow only so many files in a folder.
        part = f"{zlib.crc32(name.encode()) % 1000:03d}"
        if part not in made:
            store.create_dir(f"{base}/{part}")
            made.add(part)
        path = f"{part}/{quote(name, safe=' ')}.html"
        store.move(draft, f"{base}/{path}")
        done.append({key: name, "path": f"{folder}/{path}", "bytes": size})
        if len(done) == 1000:
            yield manifest()
            done.clear()
    yield manifest()


def write_html_files(pieces: DataFrame, folder: str, key: str, text: str, listed_at: str | None = None) -> DataFrame:
    """One UTF-8 file for each ``key`` under the new ``folder``; returns ``key``, ``path`` and ``bytes``.

    These are stored as a table at ``listed_at``, or at a new location under the shared root.

    Rows of a key must follow each other in one partition; each ``text`` becomes
    a line. Tasks write the files themselves and report them, so nothing is
    renamed or listed file by file on the driver. A file appears under its name
    when it is complete, and a repeated task replaces it by the same one.
    """
    spark = pieces.sparkSession
    store, path = file_system(spark, folder)
    if store.exists(path):
        raise FileExistsError(f"{folder} already exists")
    folder = store.makeQualified(path).toString()
    uri = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", folder))
    schema = f"{key} string, path string, bytes long"
    files = (pieces.select(F.col(key).cast("string"), F.coalesce(text, F.lit("")).cast("binary")).where(F.col(key).isNotNull())
             .mapInArrow(partial(_write_files, key=key, uri=uri, folder=folder), schema))
    return spark.read.schema(schema).parquet(write_table(files, listed_at or new_location(spark, "file-list")))
