"""Chat and mail message tables: intent labels, product mentions, outbox.

The rules are fixed phrase lists applied to accent-folded, lower-cased text
with built-in string functions, so labelling a message is a projection that
never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.text import fold, is_blank

# Intent phrases, in precedence order: the first label whose phrase occurs
# anywhere in the folded text wins.
INTENT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("email", ("correo", "email", "e-mail")),
    ("report", ("informe", "reporte", "estado de cuenta")),
    ("product", ("producto", "precio", "detalle")),
    ("orders", ("orden", "ordenes", "pedido")),
)
OUT_OF_SCOPE = "out_of_scope"

CUSTOMER_ID_PATTERN = r"(?i)(cid-[0-9]+)"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def intent_label(text: Column, rules=INTENT_RULES) -> Column:
    t = fold(text)
    label = None
    for name, phrases in rules:
        cond = None
        for p in phrases:
            c = t.contains(p)
            cond = c if cond is None else cond | c
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(F.lit(OUT_OF_SCOPE))


def label_intents(messages: DataFrame, rules=INTENT_RULES) -> DataFrame:
    """One intent label per message, with the customer id and dates it names.

    ``customer_id`` is the first ``CID-<digits>`` (any case), upper-cased;
    ``start_date``/``end_date`` are the first and second valid ISO dates;
    ``missing_id`` flags a report request without a customer id.
    """
    text = F.coalesce(F.col("Text"), F.lit(""))
    cid = F.regexp_extract(text, CUSTOMER_ID_PATTERN, 1)
    dates = F.filter(F.regexp_extract_all(text, F.lit(DATE_PATTERN), 0),
                     lambda d: F.try_to_date(d, "yyyy-MM-dd").isNotNull())
    out = messages.select(
        "MessageId",
        intent_label(F.col("Text"), rules).alias("label"),
        F.when(cid != "", F.upper(cid)).alias("customer_id"),
        F.try_to_date(F.try_element_at(dates, F.lit(1)), "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(F.try_element_at(dates, F.lit(2)), "yyyy-MM-dd").alias("end_date"))
    return out.withColumn("missing_id", (F.col("label") == "report") & F.col("customer_id").isNull())


_WORD_SPLIT = r"[^\p{L}\p{N}]+"


def _words(col: Column) -> Column:
    return F.filter(F.split(col, _WORD_SPLIT), lambda w: w != "")


def match_products(messages: DataFrame, product: DataFrame) -> DataFrame:
    """Catalog facts for product-question messages that name a product.

    A product is named when its trimmed, folded name occurs in the folded
    text as whole words. Candidates come from an equi-join of the name's
    first two words with the message's consecutive word pairs (one word for
    one-word names), so no message is compared with the whole catalog; each
    distinct (message, product) candidate is then joined back to its text and
    confirmed with a whole-word regular expression. A message naming nothing
    gives one row with ``found`` false.
    """
    q = (messages.where(F.col("MessageId").isNotNull() & (intent_label(F.col("Text")) == "product"))
         .select("MessageId", fold("Text").alias("t")))
    w = q.select("MessageId", "t", _words(F.col("t")).alias("w"))
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - 1, F.lit(1))),
                        lambda i: F.concat_ws(" ", F.try_element_at("w", i), F.try_element_at("w", i + 1)))
    # Keys carry only the message id: copying a long text onto each of its
    # keys would grow with the square of its length.
    keys = w.select("MessageId", F.explode(F.array_distinct(F.concat("w", pairs))).alias("key"))

    p = product.select("ProductID", "ProductName", "CategoryName", "ListPrice", "ProductStatus",
                       fold(F.trim("ProductName")).alias("name"))
    p = p.withColumn("nw", _words(F.col("name"))).where(F.size("nw") > 0)
    p = p.withColumn("key", F.when(F.size("nw") == 1, F.col("nw")[0])
                     .otherwise(F.concat_ws(" ", F.col("nw")[0], F.col("nw")[1]))).drop("nw")
    cand = (keys.join(p, "key").drop("key").distinct()
            .join(q.select("MessageId", "t"), "MessageId"))
    pattern = F.concat(F.lit(r"(^|[^\p{L}\p{N}])\Q"), F.col("name"), F.lit(r"\E($|[^\p{L}\p{N}])"))
    hits = (cand.where(F.regexp(F.col("t"), pattern))
            .select("MessageId", "ProductID", "ProductName", "CategoryName", "ListPrice",
                    "ProductStatus").distinct())
    return (q.select("MessageId").distinct().join(hits.withColumn("hit", F.lit(True)), "MessageId", "left")
            .select("MessageId", F.coalesce("hit", F.lit(False)).alias("found"), "ProductID", "ProductName",
                    "CategoryName", "ListPrice", "ProductStatus"))


DEFAULT_SUBJECT = "Latest chat update"
GROUP_ADDRESSES = ("ventas-todos@shop.example.invalid",)


def prepare_outbox(requests: DataFrame, default_to: str, max_length: int = 100_000,
                   groups: Iterable[str] = GROUP_ADDRESSES) -> DataFrame:
    """Mail requests as ready-to-send rows or rejects with a reason.

    The recipient defaults to ``default_to``; several recipients
    (``several_recipients``), a group address (``group_address``) and an
    empty body (``no_body``) are rejected, checked in that order. The
    subject defaults to ``Latest chat update``; the body is kept as is and
    cut to ``max_length`` characters; the type is HTML only when stated.
    """
    to = F.when(is_blank("EmailTo"), F.lit(default_to)).otherwise(F.trim("EmailTo"))
    lowered_groups = [g.lower() for g in groups]
    n_at = F.size(F.split(to, "@")) - 1
    reason = (F.when(n_at > 1, "several_recipients")
              .when(F.lower(to).isin(lowered_groups), "group_address")
              .when(is_blank("EmailBodyContent"), "no_body"))
    subject = F.when(is_blank("EmailSubject"), F.lit(DEFAULT_SUBJECT)).otherwise(F.col("EmailSubject"))
    body = F.substring(F.col("EmailBodyContent"), 1, int(max_length))
    ctype = F.when(F.lower(F.replace(F.col("ContentType"), F.lit(" "), F.lit(""))) == "html",
                   F.lit("HTML")).otherwise(F.lit("Text"))
    x = requests.select("RequestId", reason.alias("reason"), to.alias("to_"),
                        subject.alias("subject_"), body.alias("body_"), ctype.alias("content_type"))
    ok = F.col("reason").isNull()
    return x.select(
        "RequestId",
        F.when(ok, F.lit("ready")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(ok, F.col("to_")).alias("to"),
        F.when(ok, F.col("subject_")).alias("subject"),
        F.when(ok, F.col("body_")).alias("body"),
        "content_type")


# Reference SQL (DuckDB) over the raw tables, registered as views by name.

_FOLD_SQL = "translate(lower(COALESCE({c}, '')), 'áàâäãåéèêëíìîïóòôöõúùûüñçý', 'aaaaaaeeeeiiiiooooouuuuncy')"


def _label_sql(c: str) -> str:
    t = _FOLD_SQL.format(c=c)
    parts = [f"WHEN " + " OR ".join(f"contains({t}, '{p}')" for p in phrases) + f" THEN '{name}'"
             for name, phrases in INTENT_RULES]
    return "CASE " + " ".join(parts) + f" ELSE '{OUT_OF_SCOPE}' END"


LABEL_INTENTS_SQL = f"""
WITH m AS (SELECT MessageId, COALESCE(Text, '') AS Text, {_label_sql('Text')} AS label,
  NULLIF(upper(regexp_extract(COALESCE(Text, ''), '(?i)(cid-[0-9]+)', 1)), '') AS customer_id,
  list_filter(regexp_extract_all(COALESCE(Text, ''), '{DATE_PATTERN}'),
              lambda d: try_strptime(d, '%Y-%m-%d') IS NOT NULL) AS dates
  FROM chat_message)
SELECT MessageId, label, customer_id, CAST(try_strptime(dates[1], '%Y-%m-%d') AS DATE) AS start_date,
  CAST(try_strptime(dates[2], '%Y-%m-%d') AS DATE) AS end_date,
  label = 'report' AND customer_id IS NULL AS missing_id
FROM m
"""

MATCH_PRODUCTS_SQL = f"""
WITH m AS (SELECT MessageId, {_FOLD_SQL.format(c='Text')} AS t FROM chat_message
           WHERE ({_label_sql('Text')}) = 'product'),
p AS (SELECT *, {_FOLD_SQL.format(c='trim(ProductName)')} AS name FROM product),
h AS (SELECT DISTINCT m.MessageId, p.ProductID, p.ProductName, p.CategoryName, p.ListPrice, p.ProductStatus
      FROM m, p WHERE length(regexp_replace(p.name, '[^\\pL\\pN]', '', 'g')) > 0
        AND regexp_matches(m.t, '(^|[^\\pL\\pN])\\Q' || p.name || '\\E($|[^\\pL\\pN])'))
SELECT MessageId, TRUE AS found, ProductID, ProductName, CategoryName, ListPrice, ProductStatus FROM h
UNION ALL
SELECT DISTINCT MessageId, FALSE, NULL, NULL, NULL, NULL, NULL FROM m WHERE MessageId NOT IN (SELECT MessageId FROM h)
"""


def prepare_outbox_sql(default_to: str, max_length: int = 100_000) -> str:
    groups = ", ".join(f"'{g.lower()}'" for g in GROUP_ADDRESSES)
    return f"""
WITH r AS (SELECT RequestId,
  CASE WHEN EmailTo IS NULL OR trim(EmailTo) = '' THEN '{default_to}' ELSE trim(EmailTo) END AS to_,
  CASE WHEN EmailSubject IS NULL OR trim(EmailSubject) = '' THEN '{DEFAULT_SUBJECT}' ELSE EmailSubject END AS subject_,
  substring(EmailBodyContent, 1, {max_length}) AS body_,
  EmailBodyContent IS NULL OR trim(EmailBodyContent) = '' AS no_body,
  CASE WHEN lower(replace(ContentType, ' ', '')) = 'html' THEN 'HTML' ELSE 'Text' END AS content_type
  FROM mail_request),
j AS (SELECT *, CASE WHEN length(to_) - length(replace(to_, '@', '')) > 1 THEN 'several_recipients'
                     WHEN lower(to_) IN ({groups}) THEN 'group_address'
                     WHEN no_body THEN 'no_body' END AS reason FROM r)
SELECT RequestId, CASE WHEN reason IS NULL THEN 'ready' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN to_ END AS "to", CASE WHEN reason IS NULL THEN subject_ END AS subject,
  CASE WHEN reason IS NULL THEN body_ END AS body, content_type
FROM j
"""
