"""Streaming statements: render requests as they arrive, one file per request.

Of the deliveries of a request in one micro-batch the earliest counts, and
requests that an earlier micro-batch has published are left out, so each is
handled once. Each micro-batch then parses,
renders and publishes through a :class:`BatchLog`, which makes the files,
manifest, quarantine and result rows of a batch appear exactly once even
when Spark replays the batch after a restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalytics.operators import reports as R
from pedalytics.sources.schemas import REPORT_REQUEST
from pedalytics.streaming.batchlog import BatchLog, table_stream

RESULT_SCHEMA = "request_id string, accepted boolean, lines bigint, GrandTotal decimal(28,2)"
MANIFEST_SCHEMA = "request_id string, path string, bytes bigint"
QUARANTINE_SCHEMA = "request_id string, received_at timestamp_ntz, body string, reason string"


def publish_batch(batch: DataFrame, batch_id: int, log: BatchLog, issued_on) -> None:
    """Parse, render and publish the new requests of one micro-batch."""
    if log.committed(batch_id):
        return
    attempt = log.new_attempt(batch_id)
    done = log.read("result", RESULT_SCHEMA).select("request_id")
    judged = R.judge_requests(R.earliest_deliveries(batch).join(done, "request_id", "left_anti")).persist()
    lines = R.request_lines(judged)
    pages = R.render_statements(lines, issued_on)
    pages.write.mode("errorifexists").parquet(f"{attempt}/pages")
    written = batch.sparkSession.read.parquet(f"{attempt}/pages")
    # Each accepted request has one page.
    accepted = judged.where(F.col("reason").isNull()).count()
    if accepted:
        R.publish_statements(written, f"{attempt}/files", "request_id", count=accepted, manifest=f"{attempt}/manifest")
    (judged.where(F.col("reason").isNotNull())
     .select("request_id", "received_at", "body", "reason")
     .write.mode("errorifexists").parquet(f"{attempt}/quarantine"))
    result = (judged.select("request_id", F.col("reason").isNull().alias("accepted"))
              .join(written.select("request_id", "lines", "GrandTotal"), "request_id", "left"))
    result.write.mode("errorifexists").parquet(f"{attempt}/result")
    judged.unpersist()
    log.commit(batch_id, attempt)


def start_statements(spark: SparkSession, source: str, out: str, checkpoint: str,
                     issued_on=dt.date(2026, 2, 1), available_now: bool = True,
                     interval: str = "30 seconds", max_files: int | None = None) -> StreamingQuery:
    """Start rendering the request table at ``source`` into ``out``."""
    log = BatchLog(spark, out)
    reqs = table_stream(spark, source, REPORT_REQUEST, max_files)
    w = (reqs.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: publish_batch(df, bid, log, issued_on)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def read_statement_results(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out).read("result", RESULT_SCHEMA)


def read_statement_manifest(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out).read("manifest", MANIFEST_SCHEMA)
