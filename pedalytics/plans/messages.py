"""Message-table jobs over a folder of chat and mail tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pedalytics.operators import messages as N
from pedalytics.operators.catalog import answer_product_questions
from pedalytics.operators.chat_answers import answer_chat_messages
from pedalytics.operators.prose import order_lines_from_prose, prose_customers
from pedalytics.sources.sinks import new_location, write_table
from pedalytics.sources.tables import load_tables

#: Recipient used when a mail request names none: the shop's chat user inbox.
DEFAULT_TO = "usuario@shop.example.invalid"


def label_intents_job(spark: SparkSession, root: str) -> DataFrame:
    return N.label_intents(load_tables(spark, root).chat_message)


def match_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return N.match_products(t.chat_message, t.product)


def prepare_outbox_job(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows; the ready and rejected rows are also written as two tables."""
    t = load_tables(spark, root)
    path = write_table(N.prepare_outbox(t.mail_request, DEFAULT_TO), new_location(spark, "outbox"))
    out = spark.read.parquet(path)
    write_table(out.where("status = 'rejected'"), new_location(spark, "outbox-rejected"))
    return out


def product_question_answers_job(spark: SparkSession, root: str) -> DataFrame:
    """An answer from the product catalog, or none, for every product question."""
    return answer_product_questions(spark.read.parquet(f"{root}/product_question.parquet"),
                                    spark.read.parquet(f"{root}/catalog_page.parquet"))


def order_lines_from_prose_job(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that customers' prose tells of; pieces that can't be read go to a quarantine table."""
    lines, unread = order_lines_from_prose(spark.read.parquet(f"{root}/purchase_prose.parquet"), load_tables(spark, root).product)
    write_table(unread, new_location(spark, "prose-unread"))
    return lines


def prose_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """The customer that each purchase text is about."""
    return prose_customers(spark.read.parquet(f"{root}/purchase_prose.parquet"), load_tables(spark, root).retail_customer)


def answer_chat_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """An answer to every chat message; statements, emails and messages without a customer id are also written."""
    return answer_chat_messages(load_tables(spark, root), dt.date(2026, 2, 1), DEFAULT_TO, new_location(spark, "chat-statements"),
                                new_location(spark, "chat-outbox"), new_location(spark, "chat-follow-up"))
