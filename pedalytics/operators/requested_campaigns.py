"""Campaigns for the audiences that marketers describe in plain Spanish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.campaigns import EMAIL_FIELDS, segment_with_events
from pedalytics.operators.questions import Audience, read_questions, segments_from_questions
from pedalytics.operators.templates import emails_from_templates
from pedalytics.sources.sinks import new_location, write_table
from pedalytics.sources.tables import RetailTables

#: About how many emails one JSON document holds.
EMAILS_PER_DOCUMENT = 1_000


def _and(names: tuple[str, ...]) -> str:
    return " y ".join(filter(None, [", ".join(names[:-1]), names[-1]]))


def campaign_name(audience: Audience) -> str:
    """A Spanish name that says who the campaign is for."""
    a = audience
    parts = [(a.bought, lambda: f"de {_and(a.bought)}"), (a.never, lambda: f"que nunca compraron {_and(a.never)}"),
             (a.spent_over is not None, lambda: f"con más de {a.spent_over:g} gastados"),
             (a.least_orders is not None, lambda: f"con {a.least_orders} pedidos o más"),
             (a.start, lambda: f"desde {a.start}"), (a.end, lambda: f"hasta {a.end}"),
             (a.quiet_since, lambda: f"sin pedidos desde {a.quiet_since}")]
    return " ".join(["Clientes", *(say() for told, say in parts if told)])


def campaign_documents(emails: DataFrame, campaigns: DataFrame, generated_at: str) -> DataFrame:
    """Each campaign as JSON documents: ``QuestionKey``, ``part`` and the document's fields.

    ``campaigns`` has ``QuestionKey`` and ``campaign``. A large campaign is spread over several documents of about
    ``EMAILS_PER_DOCUMENT`` emails by a hash of the customer; ``totalEmails`` counts the whole campaign in each. A
    campaign without emails has one document with none.
    """
    totals = campaigns.join(emails.groupBy("QuestionKey").agg(F.count("*").alias("totalEmails")), "QuestionKey", "left").fillna(0, ["totalEmails"])
    parts = F.ceil(F.col("totalEmails") / EMAILS_PER_DOCUMENT)
    listed = (emails.join(totals, "QuestionKey").withColumn("part", F.pmod(F.xxhash64("CustomerId"), parts))
              .groupBy("QuestionKey", "part").agg(F.sort_array(F.collect_list(F.struct(*EMAIL_FIELDS))).alias("emails")))
    return totals.join(listed, "QuestionKey", "left").select(
        "QuestionKey", F.coalesce("part", F.lit(0)).alias("part"), "campaign", F.lit(generated_at).alias("generatedAt"), "totalEmails",
        F.coalesce("emails", F.array().cast(listed.schema["emails"].dataType)).alias("emails"))


def run_campaigns(t: RetailTables, questions: DataFrame, texts: DataFrame, as_of, generated_at: str, folder: str) -> DataFrame:
    """Turn each description of an audience into a campaign with an email for every customer in it.

    ``questions`` has ``QuestionKey`` and ``Text``; ``texts`` are the templates (see ``emails_from_templates``). Returns ``QuestionKey``,
    ``CustomerId``, ``TemplateKey``, ``to``, ``subject`` and ``body``. Customers whom no template fits are left out. The campaigns are
    also written as JSON documents to the new folder ``folder``.
    """
    spark = t.spark
    everyone = emails_from_templates(segment_with_events(t, as_of), texts).where("TemplateKey is not null")
    name = F.concat_ws(" ", F.coalesce("FirstName", F.lit("")), F.coalesce("LastName", F.lit("")))
    members = segments_from_questions(t, questions).where("CustomerId is not null").select(
        "QuestionKey", "CustomerId", name.alias("customerName"), F.col("FavoriteCategory").alias("favoriteCategory"))
    members = spark.read.schema(members.schema).parquet(write_table(members, new_location(spark, "campaign-members")))
    emails = members.join(everyone, "CustomerId")
    emails = spark.read.schema(emails.schema).parquet(write_table(emails, new_location(spark, "campaign-emails")))
    names = spark.createDataFrame([(key, campaign_name(a)) for key, a in read_questions(t, questions) if isinstance(a, Audience)],
                                  "QuestionKey long, campaign string").join(members.select("QuestionKey"), "QuestionKey", "left_semi")
    (campaign_documents(emails, names, generated_at).repartition("QuestionKey", "part").write.mode("errorifexists")
     .option("ignoreNullFields", "false").partitionBy("QuestionKey", "part").json(folder))
    return emails.select("QuestionKey", "CustomerId", "TemplateKey", "to", "subject", "body")
