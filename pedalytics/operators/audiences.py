"""Customer segments from SQL that callers write.

Each statement runs as its own Spark SQL job over the retail tables. Statements
that would change anything are refused before they run, and one statement's
failure leaves the others alone.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators.segments import SEGMENT_FIELDS, conform_segment
from pedalytics.sources.sinks import write_json_lines
from pedalytics.sources.tables import load_tables

AUDIENCE_TABLES = ("retail_customer", "retail_order", "order_line", "product")
#: Statements that run at the same time.
AT_ONCE = 4

_TEXT_OR_COMMENT = re.compile(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|--[^\n]*|/\*.*?\*/""", re.S)
_CHANGES = re.compile(
    r"\binto\b|\binsert\s+overwrite\b|\bdelete\s+from\b|\bupdate\s+\S+\s+(?:(?:as\s+)?\w+\s+)?set\b"
    r"|;\s*(?!select\b|with\b)\w", re.I)
#: Functions that call Java code instead of reading tables.
_CALLS_JAVA = re.compile(r"\b(?:reflect|try_reflect|java_method)\b", re.I)


def only_reads(sql: str) -> bool:
    """Whether a statement starts with SELECT or WITH and changes no data or tables."""
    bare = _TEXT_OR_COMMENT.sub(" '' ", sql)
    first = re.search(r"\w+", bare)
    return bool(first) and first[0].lower() in ("select", "with") and not _CHANGES.search(re.sub(r"`[^`]*`", "q", bare))


def audience_session(spark: SparkSession, root: str) -> SparkSession:
    """A session of its own in which the retail tables under ``root`` can be queried by name, and files can't."""
    session = spark.newSession()
    tables = load_tables(session, root)
    for name in AUDIENCE_TABLES:
        tables.table(name).createOrReplaceTempView(name)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    return session


def write_segment(session: SparkSession, sql: str | None, path: str) -> str:
    """Run one statement, write its segment to ``path`` as JSON lines and return its status.

    ``empty``: null or blank. ``not_read_only``: it would change something.
    ``failed``: it doesn't run. ``wrong_columns``: the result isn't a segment.
    ``ok``: the segment is written.
    """
    if not (sql or "").strip():
        return "empty"
    if not only_reads(sql):
        return "not_read_only"
    if _CALLS_JAVA.search(_TEXT_OR_COMMENT.sub(" ", sql)):
        return "failed"
    try:
        result = session.sql(sql)
        try:
            segment = conform_segment(result, key=None)
        except ValueError:
            result.write.format("noop").mode("overwrite").save()
            return "wrong_columns"
        write_json_lines(segment, path)
    except (PySparkException, Py4JError):
        return "failed"
    return "ok"


def segments_from_sql(spark: SparkSession, root: str, statements: DataFrame, folder: str) -> DataFrame:
    """The segments that ``statements`` (``QueryKey``, ``sql``) select, written under the new ``folder``.

    One row per row of each result; a statement without rows, refused or failed,
    gives one row with its status and null fields. The statements, not their results,
    pass through the driver.
    """
    session = audience_session(spark, root)
    rows = statements.select("QueryKey", "sql").collect()
    with ThreadPoolExecutor(AT_ONCE) as pool:
        status = list(pool.map(lambda k: write_segment(session, rows[k].sql, f"{folder}/statement={k}"), range(len(rows))))
    known = spark.createDataFrame([(k, row.QueryKey, s) for k, (row, s) in enumerate(zip(rows, status))],
                                  "statement int, QueryKey long, status string")
    fields = ", ".join(f"{f} string" for f in SEGMENT_FIELDS)
    if "ok" in status:
        found = spark.read.schema(f"{fields}, statement int").option("basePath", folder).json(
            [f"{folder}/statement={k}" for k, s in enumerate(status) if s == "ok"])
    else:
        found = spark.createDataFrame([], f"{fields}, statement int")
    return known.join(found, "statement", "left").select("QueryKey", "status", *(F.col(f) for f in SEGMENT_FIELDS))
