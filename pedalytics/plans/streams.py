"""Streaming jobs over a folder of tables, run to completion once.

Each job streams its source table(s) with an ``availableNow`` trigger:
everything present is processed in micro-batches, progress is checkpointed,
and the query stops. Run again with the same output and checkpoint folders
after more files land, and it continues from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pedalytics.plans.messages import DEFAULT_TO
from pedalytics.plans.reports import ISSUED_ON
from pedalytics.sources.sinks import new_location
from pedalytics.streaming import daily_sales, lapses, messages, statements


def _run(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def stream_intent_labels_job(spark: SparkSession, root: str) -> DataFrame:
    base = new_location(spark, "stream-intents")
    _run(messages.start_intent_labels(spark, f"{root}/chat_message.parquet", f"{base}/labels",
                                      f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/labels")


def stream_outbox_job(spark: SparkSession, root: str) -> DataFrame:
    base = new_location(spark, "stream-outbox")
    _run(*messages.start_outbox(spark, f"{root}/mail_request.parquet", f"{base}/outbox",
                                f"{base}/rejects", f"{base}/_checkpoint", DEFAULT_TO))
    return messages.read_outbox(spark, f"{base}/outbox", f"{base}/rejects")


def stream_statements_job(spark: SparkSession, root: str) -> DataFrame:
    base = new_location(spark, "stream-statements")
    _run(statements.start_statements(spark, f"{root}/report_request.parquet", f"{base}/out",
                                     f"{base}/_checkpoint", ISSUED_ON))
    return statements.read_statement_results(spark, f"{base}/out")


def streaming_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    base = new_location(spark, "stream-daily-sales")
    _run(daily_sales.start_daily_sales(spark, f"{root}/retail_order.parquet",
                                       f"{root}/order_line.parquet", f"{base}/out",
                                       f"{base}/_checkpoint"))
    return daily_sales.read_daily_sales(spark, f"{base}/out")


#: Days without an order after which a customer counts as lapsed.
LAPSED_AFTER = 180


def customer_lapses_job(spark: SparkSession, root: str) -> DataFrame:
    """Every lapse of every customer, from the orders read as a stream."""
    base = new_location(spark, "customer-lapses")
    _run(lapses.start_order_days(spark, f"{root}/retail_order.parquet", f"{base}/days", f"{base}/_checkpoint"))
    return lapses.read_customer_lapses(spark, f"{base}/days", LAPSED_AFTER)
