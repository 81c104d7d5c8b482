"""Campaign emails from the marketers' own templates.

A template's texts hold slots such as ``{{customerName}}``. They are cut into pieces
once, and every email is put together from the pieces, so what is filled in is
never searched for slots itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_SLOTS = ("eventTitle", "eventDate")
SLOTS = ("customerName", "favoriteCategory", *EVENT_SLOTS)
_SLOT = r"\{\{(?:" + "|".join(SLOTS) + r")\}\}"
#: Between a slot and the text before or after it.
_EDGE = rf"(?={_SLOT})|(?<={_SLOT})"


def _slots(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?s)\{\{(.*?)\}\}"), F.lit(1))


def usable_templates(texts: DataFrame) -> DataFrame:
    """Templates that can be filled: ``TemplateKey``, ``CategoryName``, ``for_event`` and the pieces of subject and body.

    Subject and text must neither be null nor blank nor hold a slot that nothing fills. A template
    with the event's title in its text is for customers with an event; one without any event
    slot is for the others. What names an event only in its subject, or only its date, fits nobody.
    """
    subject, body = _slots("Subject"), _slots("Text")
    known = F.array(*map(F.lit, SLOTS))
    used = F.concat(subject, body)
    for_event = F.when(F.array_contains(body, "eventTitle"), True).when(
        ~F.arrays_overlap(used, F.array(*map(F.lit, EVENT_SLOTS))), False)
    return (texts.where(F.col("Subject").rlike(r"\S") & F.col("Text").rlike(r"\S"))
            .where(F.size(F.array_except(used, known)) == 0)
            .select(F.col("TextKey").alias("TemplateKey"), "CategoryName", for_event.alias("for_event"),
                    F.split("Subject", _EDGE).alias("subject_parts"), F.split("Text", _EDGE).alias("body_parts"))
            .where("for_event is not null"))


def _filled(parts: str, values: dict[str, Column]) -> Column:
    def fill(part: Column) -> Column:
        filled = None
        for name, value in values.items():
            filled = (F if filled is None else filled).when(part == "{{" + name + "}}", F.coalesce(value, F.lit("")))
        return filled.otherwise(part)
    return F.array_join(F.transform(parts, fill), "")


def emails_from_templates(matched: DataFrame, texts: DataFrame) -> DataFrame:
    """One email per customer of ``matched`` (see ``segment_with_events``) from templates ``texts``.

    ``texts`` has ``TextKey``, ``CategoryName``, ``Subject`` and ``Text``. A template of exactly the customer's
    favourite category goes before one of any category, then the lowest key counts. Without a fitting
    template, its key, ``subject`` and ``body`` are null.
    """
    best = (usable_templates(texts).groupBy("CategoryName", "for_event")
            .agg(F.min(F.struct("TemplateKey", "subject_parts", "body_parts")).alias("template")))
    own = best.where("CategoryName is not null").select(F.col("CategoryName").alias("FavoriteCategory"), "for_event",
                                                        F.col("template").alias("own"))
    general = best.where("CategoryName is null").select("for_event", F.col("template").alias("general"))
    chosen = (matched.withColumn("for_event", F.col("EventId").isNotNull())
              .join(own, ["FavoriteCategory", "for_event"], "left").join(general, "for_event", "left")
              .withColumn("template", F.coalesce("own", "general")))
    values = {"customerName": F.concat(F.coalesce("FirstName", F.lit("")), F.lit(" "), F.coalesce("LastName", F.lit(""))),
              "favoriteCategory": F.col("FavoriteCategory"), "eventTitle": F.col("Title"),
              "eventDate": F.date_format("EventDate", "yyyy-MM-dd")}
    return chosen.select("CustomerId", "template.TemplateKey", F.trim("PrimaryEmail").alias("to"),
                         _filled("template.subject_parts", values).alias("subject"),
                         _filled("template.body_parts", values).alias("body"))
