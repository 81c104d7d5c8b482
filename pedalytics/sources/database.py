"""Reading a table from an external SQL database over JDBC.

The read is split into ``num_partitions`` range queries on a numeric, date
or timestamp column, each run by one task, so a large table is pulled in
parallel without any single connection reading it all. Every query is
stopped after ``query_timeout`` seconds (60 by default). Rows whose
partition column is null go to the first range, so each row is read once
whatever the number of partitions. The result is cast to the table's
declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.sources.schemas import SCHEMAS


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None, query_timeout: int = 60):
    """(min, max) of ``column``, computed by the database in one small query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    r = (spark.read.format("jdbc").option("url", url).option("dbtable", q)
         .option("queryTimeout", str(query_timeout)).options(**(properties or {})).load().first())
    return r["lo"] if r else None, r["hi"] if r else None


def read_database(spark: SparkSession, url: str, table: str, partition_column: str,
                  num_partitions: int = 8, lower=None, upper=None, query_timeout: int = 60,
                  properties: dict[str, str] | None = None, schema_name: str | None = None,
                  fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on ``partition_column``.

    ``lower``/``upper`` only shape the ranges (values outside still land in
    the first or last range); when omitted they are asked of the database.
    ``schema_name`` names a declared schema (e.g. ``retail_order``) to cast
    the columns to.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, partition_column, props, query_timeout)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    r = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
         .option("queryTimeout", str(query_timeout)).option("fetchsize", str(fetch_size))
         .options(**props))
    if lower is not None and upper is not None and num_partitions > 1:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower))
             .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    df = r.load()
    if schema_name:
        schema = SCHEMAS[schema_name]
        by_lower = {c.lower(): c for c in df.columns}
        df = df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
    return df
