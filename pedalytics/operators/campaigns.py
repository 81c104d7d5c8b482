"""Marketing campaigns: an event per favourite category, emails, documents.

The campaign is written from templates instead of generated prose: a
greeting, the best upcoming event of the customer's favourite category (or a
general text about the category), and an invitation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.operators import hierarchy, segments
from pedalytics.sources.tables import RetailTables

# Top category group -> marketing event topics it is matched with.
DEFAULT_TOPICS: dict[str, tuple[str, ...]] = {
    "Bikes": ("cycling",),
    "Clothing": ("fashion",),
    "Accessories": ("technology", "lifestyle"),
    "Components": ("engineering", "manufacturing"),
}

EMAIL_FIELDS = ("to", "customerName", "favoriteCategory", "subject", "body")


def best_event_per_category(t: RetailTables, as_of, topics=None) -> DataFrame:
    """(CategoryName, EventId, Title, EventDate) of the best upcoming event per category.

    Candidates share a topic with the category's top group and are dated on
    or after ``as_of``. Best: highest relevance (null last), then the nearest
    date, then the lowest id. The pick is an aggregate over a struct of those
    keys, so it needs no window and combines map-side.
    """
    topics = topics or DEFAULT_TOPICS
    mapping = t.spark.createDataFrame(
        [(g, tp) for g, tps in topics.items() for tp in tps], "TopName string, topic string")
    cat_topics = hierarchy.category_top_groups(t).join(mapping, "TopName")
    ev = (t.marketing_event
          .where(F.col("EventDate").isNotNull() & (F.col("EventDate") >= F.lit(as_of).cast("date")))
          .select(F.lower(F.trim("Topic")).alias("topic"), "EventId", "Title", "EventDate",
                  "Relevance"))
    cand = ev.join(cat_topics.select("CategoryName", "topic"), "topic")
    key = F.struct(
        F.col("Relevance").isNull().alias("rel_null"),
        (-F.col("Relevance")).alias("neg_rel"),
        F.col("EventDate").alias("date"),
        F.col("EventId").alias("id"),
        F.col("Title").alias("title"),
    )
    best = cand.groupBy("CategoryName").agg(F.min(key).alias("b"))
    return best.select("CategoryName", F.col("b.id").alias("EventId"),
                       F.col("b.title").alias("Title"), F.col("b.date").alias("EventDate"))


def segment_with_events(t: RetailTables, as_of, audience=None, topics=None) -> DataFrame:
    """The customer segment with the matched event columns (null when none)."""
    seg = segments.customer_segment(t, audience)
    best = best_event_per_category(t, as_of, topics).withColumnRenamed(
        "CategoryName", "FavoriteCategory")
    # At most one row per category name: bounded by the category table.
    return seg.join(best, "FavoriteCategory", "left")


def match_events(t: RetailTables, as_of, audience=None, topics=None) -> DataFrame:
    """Best marketing event for each segment customer's favourite category."""
    return segment_with_events(t, as_of, audience, topics).select(
        "CustomerId", "FavoriteCategory", "EventId", "Title", "EventDate")


def _paragraphs(*parts: Column) -> Column:
    return F.concat_ws("\n\n", *parts)


def campaign_emails(matched: DataFrame) -> DataFrame:
    """One Spanish email per matched segment customer.

    ``matched`` is the output of :func:`segment_with_events`. The body has three
    paragraphs separated by a blank line: greeting, event (or a general
    category text) and invitation. Subject and body both name the category.
    """
    name = F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName"))
    cat = F.col("FavoriteCategory")
    has_event = F.col("EventId").isNotNull()
    when_text = F.date_format("EventDate", "dd/MM/yyyy")
    greeting = F.concat(F.lit("Hola "), name, F.lit(","))
    middle = F.when(
        has_event,
        F.concat(F.lit("Como amante de "), cat, F.lit(", te invitamos a «"), F.col("Title"),
                 F.lit("», el "), when_text, F.lit("."))
    ).otherwise(
        F.concat(F.lit("Hemos preparado una selección de "), cat,
                 F.lit(" pensada para ti, con novedades y consejos de nuestro equipo.")))
    closing = F.lit("Te esperamos en nuestra tienda. ¡Será un placer atenderte!")
    subject = F.when(has_event, F.concat(F.lit("Evento de "), cat, F.lit(": "), F.col("Title"))) \
        .otherwise(F.concat(F.lit("Novedades de "), cat, F.lit(" para ti")))
    return matched.select(
        F.trim("PrimaryEmail").alias("to"),
        name.alias("customerName"),
        cat.alias("favoriteCategory"),
        subject.alias("subject"),
        _paragraphs(greeting, middle, closing).alias("body"),
    )


def chunks_for(emails: DataFrame, emails_per_chunk: int) -> int:
    """Number of documents that keeps each at about ``emails_per_chunk`` emails.

    One count over the emails, so document size stays bounded however large
    the campaign grows, instead of a fixed number of ever larger documents.
    """
    if emails_per_chunk < 1:
        raise ValueError("emails_per_chunk must be at least 1")
    return max(1, -(-emails.count() // emails_per_chunk))


def campaign_document(emails: DataFrame, campaign: str, generated_at: str,
                      chunks: int = 1) -> DataFrame:
    """The emails as ``chunks`` documents: header, count and sorted email list.

    Emails go to chunks by a hash of the address and name, so every email
    lands in exactly one chunk and a chunk holds about ``1 / chunks`` of the
    emails (see :func:`chunks_for` to size chunks from the data). Chunks
    without emails are still listed, with no emails.
    """
    if chunks < 1:
        raise ValueError("chunks must be at least 1")
    spark = emails.sparkSession
    keyed = emails.withColumn(
        "chunk", (F.pmod(F.xxhash64("to", "customerName"), F.lit(chunks)) + 1).cast("int"))
    grouped = keyed.groupBy("chunk").agg(
        F.count("*").alias("totalEmails"),
        F.sort_array(F.collect_list(F.struct(*EMAIL_FIELDS))).alias("emails"))
    all_chunks = spark.range(1, chunks + 1).select(F.col("id").cast("int").alias("chunk"))
    empty = F.array().cast(grouped.schema["emails"].dataType)
    return all_chunks.join(grouped, "chunk", "left").select(
        "chunk",
        F.lit(campaign).alias("campaign"),
        F.lit(generated_at).alias("generatedAt"),
        F.coalesce("totalEmails", F.lit(0)).cast("long").alias("totalEmails"),
        F.coalesce("emails", empty).alias("emails"),
    )


def write_campaign_documents(doc: DataFrame, path: str) -> str:
    """Write each chunk as one JSON document (one file per chunk folder)."""
    (doc.repartition("chunk").write.mode("errorifexists")
     .option("ignoreNullFields", "false").partitionBy("chunk").json(path))
    return path


# Reference SQL (DuckDB) over the raw tables, registered as views by name.

def match_events_sql(as_of: str) -> str:
    from pedalytics.operators.segments import CUSTOMER_SEGMENT_SQL
    topics = ", ".join(f"('{g}', '{tp}')" for g, tps in DEFAULT_TOPICS.items() for tp in tps)
    return f"""
WITH RECURSIVE seg AS ({CUSTOMER_SEGMENT_SQL}),
pc AS (SELECT CategoryID AS id, CategoryName AS name,
         CASE WHEN regexp_full_match(trim(ParentCategoryId), '[0-9]+')
              THEN TRY_CAST(trim(ParentCategoryId) AS BIGINT) END AS pid FROM product_category),
e AS (SELECT pc.id, pc.name, CASE WHEN b.id IS NOT NULL THEN pc.pid END AS parent
      FROM pc LEFT JOIN pc b ON b.id = pc.pid),
walk(start, cur, steps) AS (
  SELECT id, id, 0 FROM e
  UNION ALL
  SELECT w.start, e.parent, w.steps + 1 FROM walk w JOIN e ON e.id = w.cur
  WHERE e.parent IS NOT NULL AND w.steps <= (SELECT COUNT(*) FROM e)),
tops AS (SELECT DISTINCT s.name AS CategoryName, r.name AS TopName
         FROM walk w JOIN e r ON r.id = w.cur AND r.parent IS NULL JOIN e s ON s.id = w.start),
m AS (SELECT * FROM (VALUES {topics}) t(TopName, topic)),
ct AS (SELECT DISTINCT CategoryName, topic FROM tops JOIN m USING (TopName)),
ev AS (SELECT lower(trim(Topic)) AS topic, EventId, Title, EventDate, Relevance FROM marketing_event
       WHERE EventDate IS NOT NULL AND EventDate >= DATE '{as_of}'),
cand AS (SELECT ct.CategoryName, ev.* FROM ct JOIN ev USING (topic)),
best AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CategoryName
           ORDER BY Relevance DESC NULLS LAST, EventDate, EventId) AS rn FROM cand) WHERE rn = 1)
SELECT seg.CustomerId, seg.FavoriteCategory, best.EventId, best.Title, best.EventDate,
       seg.FirstName, seg.LastName, seg.PrimaryEmail
FROM seg LEFT JOIN best ON best.CategoryName = seg.FavoriteCategory
"""


def match_events_contract_sql(as_of: str) -> str:
    return (f"SELECT CustomerId, FavoriteCategory, EventId, Title, EventDate "
            f"FROM ({match_events_sql(as_of)})")


def campaign_emails_sql(as_of: str) -> str:
    nl = "chr(10) || chr(10)"
    return f"""
WITH m AS ({match_events_sql(as_of)})
SELECT trim(PrimaryEmail) AS "to", FirstName || ' ' || LastName AS customerName,
  FavoriteCategory AS favoriteCategory,
  CASE WHEN EventId IS NOT NULL THEN 'Evento de ' || FavoriteCategory || ': ' || Title
       ELSE 'Novedades de ' || FavoriteCategory || ' para ti' END AS subject,
  'Hola ' || FirstName || ' ' || LastName || ',' || {nl} ||
  CASE WHEN EventId IS NOT NULL
       THEN 'Como amante de ' || FavoriteCategory || ', te invitamos a «' || Title || '», el '
            || strftime(EventDate, '%d/%m/%Y') || '.'
       ELSE 'Hemos preparado una selección de ' || FavoriteCategory
            || ' pensada para ti, con novedades y consejos de nuestro equipo.' END
  || {nl} || 'Te esperamos en nuestra tienda. ¡Será un placer atenderte!' AS body
FROM m
"""
