"""Statements for everyone who asks for one in the chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators import messages as N
from pedalytics.operators import reports as R
from pedalytics.operators.orders import ORDER_LINE_DETAILS_SQL, statement_lines
from pedalytics.sources.sinks import new_location, write_table
from pedalytics.sources.tables import RetailTables


def requested_lines(t: RetailTables, requests: DataFrame) -> DataFrame:
    """Statement lines of report requests, with the header fields: those the message lists, else the customer's orders.

    ``requests`` comes from ``label_intents``. Orders count from ``start_date`` to ``end_date``; a missing date
    leaves that side open, and without any date, undated orders count too.
    """
    told, _ = R.extract_order_lines(t.chat_message.join(requests, "MessageId", "left_semi"))
    told = told.join(requests.select("MessageId", "start_date", "end_date"), "MessageId")
    asked = (requests.where("customer_id is not null").join(told.select("MessageId"), "MessageId", "left_anti")
             .select("MessageId", F.col("customer_id").alias("CustomerId"), "start_date", "end_date"))
    orders = t.orders_of("CustomerId", "OrderNumber", "OrderDate", customer=True).join(
        asked.select("CustomerId").distinct(), "CustomerId", "left_semi")
    in_period = ("start_date is null and end_date is null or "
                 "OrderDate >= coalesce(start_date, OrderDate) and OrderDate <= coalesce(end_date, OrderDate)")
    names = t.retail_customer.select("CustomerId", F.concat("FirstName", F.lit(" "), "LastName").alias("CustomerName"))
    found = (statement_lines(t, orders).drop("OrderId", "ProductId").join(asked, "CustomerId").where(in_period)
             .join(names, "CustomerId", "left"))
    text = [F.date_format(c, "yyyy-MM-dd").alias(name) for c, name in (("start_date", "StartDate"), ("end_date", "EndDate"))]
    fields = ["MessageId", "CustomerName", *text, *(
        F.date_format(n, "yyyy-MM-dd").alias(n) if n == "OrderDate" else n for n in R.LINE_FIELDS)]
    return told.select(*fields).unionByName(found.select(*fields))


def publish_requested(t: RetailTables, requests: DataFrame, issued_on, folder: str) -> DataFrame:
    """Write a statement under ``folder`` for each of ``requests`` (from ``label_intents``) that has lines to show.

    Returns a row per request with its ``status`` (``published``, ``missing_id`` or ``no_orders``), ``CustomerId``, ``lines``,
    ``GrandTotal``, and the ``path`` and ``html`` of its statement.
    """
    spark = t.spark

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, new_location(spark, name)))

    requests = stored(requests, "report-messages")
    # Lines with equal numbers go by their other fields.
    position = F.xxhash64(*R.LINE_FIELDS).alias("position")
    pages = stored(R.render_statements(requested_lines(t, requests).select("*", position), issued_on, key="MessageId"), "report-pages")
    files = R.publish_statements(pages, folder, "MessageId")
    answers = (requests.join(pages.select("MessageId", "lines", F.coalesce("GrandTotal", F.lit(0)).cast("decimal(28,2)").alias("GrandTotal"), "html"),
                             "MessageId", "left").join(files.select("MessageId", "path"), "MessageId", "left"))
    status = F.when(F.col("lines").isNotNull(), "published").when(F.col("customer_id").isNull(), "missing_id").otherwise("no_orders")
    return answers.select("MessageId", status.alias("status"), F.col("customer_id").alias("CustomerId"), "lines", "GrandTotal", "path", "html")


def answer_report_messages(t: RetailTables, issued_on, folder: str, follow_up: str) -> DataFrame:
    """Publish a statement for each chat message that asks for a report and has lines to show.

    One HTML file per statement is written under ``folder``, and the messages without a customer id and without
    lines of their own to the new table ``follow_up``. Returns a row per report message with its ``status``:
    ``published``, ``missing_id`` or ``no_orders``.
    """
    answers = publish_requested(t, N.label_intents(t.chat_message).where("label = 'report'"), issued_on, folder).drop("html")
    waiting = answers.where("status = 'missing_id'").select("MessageId")
    write_table(t.chat_message.join(waiting, "MessageId", "left_semi"), follow_up)
    return answers


#: Answers to messages that list no order lines themselves.
REPORTS_FROM_ORDERS_SQL = f"""
WITH asked AS (
    SELECT i.* FROM ({N.LABEL_INTENTS_SQL}) i JOIN chat_message c USING (MessageId)
    WHERE label = 'report' AND NOT contains(COALESCE(c.Text, ''), '{R.TRIGGER}')),
bought AS ({ORDER_LINE_DETAILS_SQL}),
found AS (
    SELECT a.MessageId, count(*) AS lines, COALESCE(sum(b.LineTotal), 0) AS total
    FROM asked a JOIN bought b ON b.CustomerId = a.customer_id
        AND (a.start_date IS NULL AND a.end_date IS NULL
             OR b.OrderDate >= COALESCE(a.start_date, b.OrderDate) AND b.OrderDate <= COALESCE(a.end_date, b.OrderDate))
    GROUP BY a.MessageId)
SELECT MessageId,
       CASE WHEN lines IS NOT NULL THEN 'published' WHEN customer_id IS NULL THEN 'missing_id' ELSE 'no_orders' END AS status,
       customer_id AS CustomerId, lines, total AS GrandTotal
FROM asked LEFT JOIN found USING (MessageId)
"""
