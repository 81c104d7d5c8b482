"""Segment and campaign jobs over a folder of retail tables.

Each ``*_job(spark, root)`` loads the tables under ``root``, runs one
operator with its default parameters over every customer, performs the
writes the job owes (JSON export, JSON documents) to a new folder under the
shared output root, and returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.operators import audiences, campaigns, questions, requested_campaigns, segments, templates
from pedalytics.sources.sinks import new_location, write_json_lines, write_table
from pedalytics.sources.tables import load_tables

#: The first day after the last order in the tables; used as the default
#: "today" of campaign and retention jobs so their output is repeatable.
DEFAULT_AS_OF = dt.date(2026, 2, 1)


def contactable_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return segments.contactable_customers(load_tables(spark, root))


def favorite_category_job(spark: SparkSession, root: str) -> DataFrame:
    return segments.favorite_category(load_tables(spark, root))


def customer_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """The segment of all customers, exported as JSON lines and read back."""
    seg = segments.customer_segment(load_tables(spark, root))
    path = write_json_lines(seg, new_location(spark, "customer-segment"))
    return spark.read.schema(seg.schema).json(path)


def segments_from_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """The segments that marketers' own SQL statements select, exported as JSON lines and read back."""
    statements = spark.read.parquet(f"{root}/marketer_text.parquet").where("Kind = 'sql'").select(
        F.col("TextKey").alias("QueryKey"), F.col("Text").alias("sql"))
    return audiences.segments_from_sql(spark, root, statements, new_location(spark, "sql-segments"))


def rfm_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and value scores with a segment name for every buyer.

    The per-customer measures are stored once in the shared folder, since
    both the quintile cut points and the scores read them.
    """
    t = load_tables(spark, root)
    measures = segments.rfm_measures(t, DEFAULT_AS_OF)
    measures = spark.read.parquet(write_table(measures, new_location(spark, "rfm-measures")))
    return segments.rfm_segments(t, DEFAULT_AS_OF, measures=measures)


def buyers_of_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Buyers of every road-cycling category (bikes and frames)."""
    return segments.buyers_of_category(
        load_tables(spark, root), ["Road Bikes", "Road Frames"])


def lapsed_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers with no order in the 180 days before the default as-of day."""
    return segments.lapsed_customers(load_tables(spark, root), DEFAULT_AS_OF, 180)


#: Events on or after this day are candidates for the campaign.
EVENTS_FROM = dt.date(2025, 1, 1)


def match_events_job(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.match_events(load_tables(spark, root), as_of=EVENTS_FROM)


def campaign_emails_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return campaigns.campaign_emails(campaigns.segment_with_events(t, as_of=EVENTS_FROM))


#: Emails per campaign document: documents stay about this size (a few MB)
#: at any audience size; the number of documents grows instead.
EMAILS_PER_DOCUMENT = 1000


def campaign_document_job(spark: SparkSession, root: str) -> DataFrame:
    """The campaign as JSON documents of about 1,000 emails each, one file per document."""
    t = load_tables(spark, root)
    emails = campaigns.campaign_emails(campaigns.segment_with_events(t, as_of=EVENTS_FROM))
    emails = spark.read.schema(emails.schema).parquet(write_table(emails, new_location(spark, "campaign-emails")))
    doc = campaigns.campaign_document(emails, "Campaña de temporada", "2026-02-01T00:00:00Z",
                                      campaigns.chunks_for(emails, EMAILS_PER_DOCUMENT))
    path = campaigns.write_campaign_documents(doc, new_location(spark, "campaign"))
    return spark.read.schema(doc.schema).json(path).select(*doc.columns).orderBy("chunk")


def segments_from_questions_job(spark: SparkSession, root: str) -> DataFrame:
    """The segments that marketers describe in plain Spanish, with the condition behind each."""
    asked = spark.read.parquet(f"{root}/marketer_text.parquet").where("Kind = 'question'").select(
        F.col("TextKey").alias("QuestionKey"), "Text")
    return questions.segments_from_questions(load_tables(spark, root), asked)


def campaign_from_templates_job(spark: SparkSession, root: str) -> DataFrame:
    """An email for every segment customer from the marketers' templates."""
    texts = spark.read.parquet(f"{root}/marketer_text.parquet").where("Kind = 'template'")
    return templates.emails_from_templates(campaigns.segment_with_events(load_tables(spark, root), as_of=EVENTS_FROM), texts)


def run_campaigns_job(spark: SparkSession, root: str) -> DataFrame:
    """A campaign for every audience that marketers describe, also written as JSON documents."""
    texts = spark.read.parquet(f"{root}/marketer_text.parquet")
    asked = texts.where("Kind = 'question'").select(F.col("TextKey").alias("QuestionKey"), "Text")
    return requested_campaigns.run_campaigns(load_tables(spark, root), asked, texts.where("Kind = 'template'"), EVENTS_FROM,
                                             "2026-02-01T00:00:00Z", new_location(spark, "campaigns"))
