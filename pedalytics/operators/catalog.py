"""Answers to product questions from the pages of a product catalog.

Pages are Spanish prose with a product on each line. Facts are read off the
lines once; of a product on several pages, those of the latest edition count.
Questions find their product by name, whole words in any letter case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.text import fold

#: Wordings of each property, with its value as the only group.
PROPERTIES: dict[str, tuple[str, ...]] = {
    "material": (r"(?:est[aá] hech[oa]|fabricad[oa]) (?:de|en) ([^.;,]+)", r"material es (?:de )?([^.;,]+)", r"cuerpo de ([^.;,]+)"),
    "warranty": (r"garantía (?:de|cubre|es de|dura) (\d+ (?:mes(?:es)?|años?))",),
    "weight": (r"(?:pesa|peso es de) (\d[\d.,]* ?k?g)\b",),
    "colour": (r"en color ([^.;,]+)", r"color es ([^.;,]+)"),
}
#: Words of folded questions that ask for a property; a question with none asks for all of them.
ASKED: dict[str, str] = {"material": r"\b(?:materiale?s?|hech[oa]s?)\b", "warranty": r"\bgarantias?\b",
                         "weight": r"\b(?:pesa|pesan|peso)\b", "colour": r"\bcolor(?:es)?\b"}
_SPOKEN = {"material": "material: ", "warranty": "garantía: ", "weight": "peso: ", "colour": "color: "}

#: Parts into which the questions on one product are dealt.
PARTS = 16


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, length: int) -> Column:
    """All runs of so many words, with the place where they start."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.struct(
        F.array_join(F.slice(words, at, length), " ").alias("name"), at.alias("at"), F.lit(length).alias("length")))


def catalog_facts(pages: DataFrame) -> DataFrame:
    """Facts on each product from its latest page: ``name`` (folded words), ``ProductName``, ``EditionDate``, a column per property.

    A property that this page doesn't state is null, even if an older edition did. Of pages with one
    date, that with the higher ``PageKey`` counts.
    """
    lines = pages.select("PageKey", "EditionDate", F.explode(F.split("Text", r"\R")).alias("line")).where("instr(line, ':') > 1")
    told = F.expr("substr(line, instr(line, ':') + 1)")
    facts = [F.coalesce(*(F.nullif(F.trim(F.regexp_extract(told, f"(?i){p}", 1)), F.lit("")) for p in wordings)).alias(name)
             for name, wordings in PROPERTIES.items()]
    named = lines.select(F.trim(F.substring_index("line", ":", 1)).alias("ProductName"), "PageKey", "EditionDate", *facts)
    named = named.withColumn("name", F.array_join(_words(fold("ProductName")), " ")).where("name != ''")
    return (named.groupBy("name").agg(F.max_by(F.struct("ProductName", "EditionDate", *PROPERTIES), F.struct("EditionDate", "PageKey")).alias("f"))
            .select("name", "f.*"))


def answer_product_questions(questions: DataFrame, pages: DataFrame) -> DataFrame:
    """One answer for each question (``QuestionKey``, ``Text``) on products of the catalog ``pages``.

    ``status``: ``answered``; ``not_stated`` if the latest page lacks all that was asked for; ``not_found`` if
    the question names no product of the catalog. ``Answer`` is null unless answered. If names overlap, the
    longest counts, then the first in the text. Questions are compared with names by their runs of words, and those
    on a product are dealt over several tasks, however many they are.
    """
    facts = catalog_facts(pages)
    lengths = sorted(row[0] for row in facts.select(F.size(F.split("name", " "))).distinct().collect())
    asked = questions.select("QuestionKey", fold("Text").alias("text")).withColumn("words", _words(F.col("text")))
    runs = F.concat(F.array().cast("array<struct<name:string,at:int,length:int>>"), *(_runs(F.col("words"), n) for n in lengths))
    keys = asked.select("QuestionKey", F.inline(runs)).withColumn("part", F.pmod(F.xxhash64("QuestionKey"), F.lit(PARTS)))
    dealt = facts.withColumn("part", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")))
    found = (keys.join(dealt, ["name", "part"]).groupBy("QuestionKey")
             .agg(F.max_by(F.struct("ProductName", "EditionDate", *PROPERTIES), F.struct("length", -F.col("at"))).alias("f")))

    every = ~F.coalesce(*(F.nullif(F.col("text").rlike(p), F.lit(False)) for p in ASKED.values()), F.lit(False))
    wanted = asked.select("QuestionKey", *((every | F.col("text").rlike(p)).alias(f"asks_{name}") for name, p in ASKED.items()))
    answer = F.concat_ws("; ", *(F.when(F.col(f"asks_{name}"), F.concat(F.lit(_SPOKEN[name]), F.col(f"f.{name}"))) for name in PROPERTIES))
    return (wanted.join(found, "QuestionKey", "left").withColumn("said", F.nullif(answer, F.lit("")))
            .select("QuestionKey", F.when(F.col("f").isNull(), "not_found").when(F.col("said").isNull(), "not_stated")
                    .otherwise("answered").alias("status"), "f.ProductName", "f.EditionDate", F.col("said").alias("Answer")))
