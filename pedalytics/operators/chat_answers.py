"""An answer to every chat message: statements, orders, product facts, or an earlier answer sent by email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.functions.text import fold
from pedalytics.operators import messages as N
from pedalytics.operators.orders import latest_order
from pedalytics.operators.report_answers import publish_requested
from pedalytics.sources.sinks import new_location, write_table
from pedalytics.sources.tables import RetailTables

LATEST, LAST_MONTH = "ultima orden", "mes pasado"
_ASKED = ("CustomerId", "latest", "start_date", "end_date")


def _listed(rows: Column) -> Column:
    """Lines of text from an array of structs with a ``line``, in the order of the structs."""
    return F.array_join(F.transform(F.sort_array(rows), lambda row: row["line"]), "\n")


def order_answers(t: RetailTables, messages: DataFrame) -> DataFrame:
    """Orders that ``messages`` with label ``orders`` ask for: ``MessageId``, ``items`` and the text ``answer``.

    ``ultima orden`` asks for the latest dated order. Otherwise the message's dates count, and without
    any ``mes pasado`` means the calendar month before the message. Equal requests are looked up once.
    """
    month = F.add_months(F.trunc("SentAt", "month"), -1)
    past = F.expr("start_date is null and end_date is null") & F.col("folded").contains(LAST_MONTH)
    latest = F.col("folded").contains(LATEST)
    asked = (messages.where("label = 'orders' and customer_id is not null")
             .select("MessageId", F.col("customer_id").alias("CustomerId"), latest.alias("latest"),
                     F.when(~latest, F.when(past, month).otherwise(F.col("start_date"))).alias("start_date"),
                     F.when(~latest, F.when(past, F.last_day(month)).otherwise(F.col("end_date"))).alias("end_date")))
    requests = asked.select(*_ASKED).distinct()
    fields = ("CustomerId", "OrderId", "OrderNumber", "OrderDate", "OrderStatus", "OrderTotal")
    in_period = ("start_date is null and end_date is null or "
                 "OrderDate >= coalesce(start_date, OrderDate) and OrderDate <= coalesce(end_date, OrderDate)")
    dated = t.orders_of(*fields, "IsoCurrencyCode", customer=True).select(*fields).join(
        requests.where("not latest"), "CustomerId").where(in_period)
    found = dated.unionByName(latest_order(t).join(requests.where("latest"), "CustomerId"))
    text = F.concat_ws(", ", F.concat(F.lit("Orden "), "OrderNumber"), F.date_format("OrderDate", "yyyy-MM-dd"), "OrderStatus",
                       F.col("OrderTotal").cast("string"))
    answers = found.groupBy(*_ASKED).agg(
        F.count("*").alias("items"), _listed(F.collect_list(F.struct("OrderDate", "OrderId", text.alias("line")))).alias("answer"))
    same = [asked[c].eqNullSafe(answers[c]) for c in _ASKED]
    return asked.join(answers, same).select("MessageId", "items", "answer")


def product_answers(t: RetailTables) -> DataFrame:
    """Facts on the products that messages name: ``MessageId``, ``items`` and the text ``answer``."""
    text = F.concat_ws(", ", "ProductName", "CategoryName", F.col("ListPrice").cast("string"), "ProductStatus")
    return (N.match_products(t.chat_message, t.product).where("found").groupBy("MessageId")
            .agg(F.count("*").alias("items"), _listed(F.collect_list(F.struct("ProductName", "ProductID", text.alias("line")))).alias("answer")))


def answers_to_send(messages: DataFrame) -> DataFrame:
    """The latest answered message before every email request of a conversation: ``MessageId``, ``SourceMessageId``.

    ``messages`` has ``MessageId``, ``ConversationId``, ``SentAt``, ``label`` and ``answered``. Each day of a conversation is
    searched by itself, then the days' last answers are carried on, so a busy conversation is not one group.
    """
    source = F.when(F.col("answered") & (F.col("label") != "email"), F.col("MessageId"))
    points = (messages.where("answered or label = 'email'").withColumn("source", source)
              .withColumn("day", F.to_date("SentAt")))
    def before(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)
    same_day = before(Window.partitionBy("ConversationId", "day").orderBy("SentAt", "MessageId"))
    days = (points.groupBy("ConversationId", "day")
            .agg(F.max(F.when(F.col("source").isNotNull(), F.struct("SentAt", "MessageId")))["MessageId"].alias("last"))
            .withColumn("carried", F.last("last", ignorenulls=True).over(before(Window.partitionBy("ConversationId").orderBy("day")))))
    return (points.withColumn("near", F.last("source", ignorenulls=True).over(same_day)).where("label = 'email'")
            .join(days.select("ConversationId", "day", "carried"), ["ConversationId", "day"])
            .select("MessageId", F.coalesce("near", "carried").alias("SourceMessageId")).where("SourceMessageId is not null"))


def answer_chat_messages(t: RetailTables, issued_on, to: str, folder: str, outbox: str, follow_up: str) -> DataFrame:
    """Answer every chat message by its label (see ``label_intents``).

    Returns ``MessageId``, ``label``, ``status``, ``items`` (statement lines, orders or products), ``SourceMessageId`` and the text
    ``answer``. ``status`` is ``answered``, ``missing_id`` (a report or orders without a customer), ``out_of_scope`` or ``not_found``.
    An email repeats the conversation's latest earlier answer, which ``SourceMessageId`` names.

    Statements are written as HTML files under ``folder``, emails for ``to`` to the new table ``outbox``, and messages without
    a customer id to the new table ``follow_up``. An answer is one value, as large as the orders it lists.
    """
    spark = t.spark

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, new_location(spark, name)))

    sent = t.chat_message.select("MessageId", "ConversationId", "SentAt", F.coalesce(fold("Text"), F.lit("")).alias("folded"))
    messages = stored(N.label_intents(t.chat_message).join(sent, "MessageId"), "labelled-messages")
    reports = publish_requested(t, messages.where("label = 'report'").drop("ConversationId", "SentAt", "folded"), issued_on, folder)
    found = stored(reports.where("status = 'published'").select("MessageId", F.col("lines").alias("items"), F.col("html").alias("answer"))
                   .unionByName(order_answers(t, messages)).unionByName(product_answers(t)), "found-answers")
    known = messages.join(found.select("MessageId", F.lit(True).alias("answered")), "MessageId", "left").fillna(False, ["answered"])
    emails = answers_to_send(known).join(found.withColumnRenamed("MessageId", "SourceMessageId"), "SourceMessageId")
    answers = found.withColumn("SourceMessageId", F.lit(None).cast("string")).unionByName(emails)
    status = (F.when(F.col("items").isNotNull(), "answered")
              .when(F.col("label").isin("report", "orders") & F.col("customer_id").isNull(), "missing_id")
              .when(F.col("label") == N.OUT_OF_SCOPE, N.OUT_OF_SCOPE).otherwise("not_found"))
    result = stored(messages.join(answers, "MessageId", "left")
                    .select("MessageId", "label", status.alias("status"), "items", "SourceMessageId", "answer"), "chat-answers")
    write_table(result.where("label = 'email' and status = 'answered'").select(
        "MessageId", F.lit(to).alias("to"), F.lit(N.DEFAULT_SUBJECT).alias("subject"), F.col("answer").alias("body")), outbox)
    write_table(t.chat_message.join(result.where("status = 'missing_id'").select("MessageId"), "MessageId", "left_semi"), follow_up)
    return result
