"""Working tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pedalytics.sources.sinks import new_location


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Later steps then start from files instead of repeating the work before
    them, and no executor holds the only copy of anything.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
