"""Streaming message jobs: intent labels and the mail outbox.

Both are stateless projections of the batch operators, written with Spark's
file sink: the sink's commit log and the query checkpoint make each
micro-batch land exactly once, so a stopped query resumes where it left off
with no message lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pedalytics.operators import messages as N
from pedalytics.sources.schemas import CHAT_MESSAGE, MAIL_REQUEST
from pedalytics.streaming.batchlog import table_stream


def _trigger(w, available_now: bool, interval: str):
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)


def start_intent_labels(spark: SparkSession, source: str, out: str, checkpoint: str,
                        available_now: bool = True, interval: str = "30 seconds",
                        max_files: int | None = None) -> StreamingQuery:
    """Label chat messages as they arrive and append them to the table at ``out``."""
    msgs = table_stream(spark, source, CHAT_MESSAGE, max_files)
    w = (N.label_intents(msgs).writeStream.format("parquet").outputMode("append")
         .option("path", out).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def start_outbox(spark: SparkSession, source: str, outbox: str, rejects: str, checkpoint: str,
                 default_to: str, available_now: bool = True, interval: str = "30 seconds",
                 max_files: int | None = None) -> list[StreamingQuery]:
    """Prepare mail requests as they arrive: ready rows to ``outbox``, rejects to ``rejects``.

    Two file-sink queries over the same source, each with its own checkpoint,
    so each table is exactly-once on its own.
    """
    reqs = table_stream(spark, source, MAIL_REQUEST, max_files)
    prepared = N.prepare_outbox(reqs, default_to)
    out = []
    for name, path, cond in (("outbox", outbox, "status = 'ready'"),
                             ("rejects", rejects, "status = 'rejected'")):
        w = (prepared.where(cond).writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        out.append(_trigger(w, available_now, interval).start())
    return out


def read_outbox(spark: SparkSession, outbox: str, rejects: str) -> DataFrame:
    return spark.read.parquet(outbox).unionByName(spark.read.parquet(rejects))
