"""Order lines out of free Spanish prose on what a customer bought.

Prose leaves things open: product names hold commas and numbers, ``1.250`` may be
one or a thousand, and some lines lack the category, the unit price or the total.
So each line gets several readings, and weights decide: most counts that the
product catalog has the name, then that the category is that product's, that the
amounts multiply and that numbers are written as in the rest of the text.

All steps are Spark functions, and each order and line is a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.text import fold

_NUMBER = r"\d[\d.,]*\d|\d"
_UNITS = r"(\d+|una?) unidad(?:es)?"
_ASKED_ONLY = r"(?is)\s*(?:también )?(?:preguntó|consultó|se interesó) por .*?(?:pero )?no l[oa]s? (?:compró|llevó|pidió)\."
_NAME = r"(\p{L}[\p{L}\p{M}'’. -]*?)"
_CUSTOMER = (rf"(?:compras|pedidos) de {_NAME}(?:,|\.(?: |$)|:)", rf"^\s*{_NAME} (?:realizó|hizo|compró)",
             rf", {_NAME} (?:realizó|hizo|compró)")
_BRAND = r"(?:productos de|la marca) ([^,.:;]+)"
_DATE = r"\d{4}-\d{1,2}-\d{1,2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2} de \p{L}+ de \d{4}"
_ORDER_START = (rf"(?<=[.:]\s)(?=(?:Orden|Pedido) \S+ \(|En (?:el pedido|la orden) \S+ del? "
                rf"|El (?:{_DATE}), con (?:la orden|el pedido) )")
_ORDER_NUMBER = r"(?i)(?:orden|pedido) ([\p{L}\d][\p{L}\d/-]*)"
_MONTHS = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre",
           "noviembre", "diciembre")

_PRICE = rf"(?i) a ({_NUMBER})(?= (?:cada|la|por) un|,|$)"
_TOTAL = rf"(?i)(?:\btotal(?: de)?|\bsuman|^por) ({_NUMBER})"
_CATEGORY = r"(?i), de la categoría ([^:;]+):|\(([^()]+)\)[^()]*$"
#: What surrounds the product's name in a line.
_AROUND = (rf"(?i)^línea \d+, |^por (?:{_NUMBER}) se llevó |\b{_UNITS}(?: de\b)?| a (?:{_NUMBER})(?: (?:cada|la|por) un\w*)?(?=,|$)"
           rf"|,? (?:en )?total(?: de)? (?:{_NUMBER})|,? que suman (?:{_NUMBER})|, de la categoría [^:;]+:")


def spanish_date(text: Column) -> Column:
    """The first date in a text: ``2025-03-14``, ``14/03/2025`` or ``14 de marzo de 2025``."""
    found = F.regexp_extract(text, _DATE, 0)
    words = F.split(found, " de ")
    month = F.array_position(F.array(*map(F.lit, _MONTHS)), F.lower(F.try_element_at(words, F.lit(2))))
    spoken = F.concat_ws("-", F.try_element_at(words, F.lit(3)), F.when(month > 0, month).cast("string"), words[0])
    return F.coalesce(F.try_to_date(found, "yyyy-M-d"), F.try_to_date(found, "d/M/yyyy"), F.try_to_date(spoken, "yyyy-M-d"))


def _amount(text: Column, decimal_sign: str) -> Column:
    """A number written with ``.`` or ``,`` before its decimals, or null if it can't be."""
    group, point = (",", r"\.") if decimal_sign == "." else (r"\.", ",")
    fits = text.rlike(rf"^(?:\d{{1,3}}(?:{group}\d{{3}})+|\d+)(?:{point}\d+)?$")
    plain = F.replace(F.replace(text, F.lit("," if decimal_sign == "." else "."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(fits, plain.try_cast("decimal(18,2)"))


def _extracted(text: Column | str, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.trim(F.regexp_extract(text, pattern, group)), F.lit(""))


def prose_orders(texts: DataFrame) -> DataFrame:
    """The orders that prose tells of, one row per line of text: who, which order, when and ``said``.

    ``texts`` has ``ProseKey`` and ``Text``. Products that were only asked about are left out. ``decimals``
    is the decimal sign that most numbers of the text show.
    """
    t = texts.where(F.col("Text").rlike(r"\S")).select("ProseKey", F.regexp_replace("Text", _ASKED_ONLY, "").alias("text"))
    points, commas = (F.size(F.regexp_extract_all("text", F.lit(rf"\d{sign}\d\d(?!\d)"), F.lit(0))) for sign in (r"\.", ","))
    orders = t.select(
        "ProseKey", F.coalesce(*(_extracted("text", p) for p in _CUSTOMER)).alias("CustomerName"),
        _extracted("text", _BRAND).alias("brand"), F.when(commas > points, ",").otherwise(".").alias("decimals"),
        F.posexplode(F.split("text", _ORDER_START)).alias("order", "told"))
    body = F.regexp_replace(F.expr("substr(told, instr(told, ': ') + 2)"), r"[.\s]+$", "")
    head = F.substring_index("told", ": ", 1)
    return (orders.where(F.col("told").rlike(_ORDER_NUMBER) & F.col("told").contains(": "))
            .select("ProseKey", "CustomerName", "brand", "decimals", "order", _extracted(head, _ORDER_NUMBER).alias("OrderNumber"),
                    spanish_date(head).alias("OrderDate"), F.posexplode(F.split(body, r";\s+")).alias("place", "said"))
            .where("OrderNumber is not null and said != ''"))


def order_lines_from_prose(texts: DataFrame, product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines that prose tells of -> (lines, unread).

    Lines have the product's catalog id, name and category if the catalog has its
    name; otherwise the words of the text and no ``ProductID``. Of products with
    one name, that of the stated category or else the lowest id counts. ``BrandName``
    is the one stated for the whole text, or the catalog's. A missing unit price or
    total is worked out from the other. ``OrderLineNumber`` is stated or counted.

    ``unread`` has the pieces of orders without a product, a quantity or any amount.
    """
    said = F.col("said")
    bare = F.regexp_replace(said, _AROUND, "")
    trimmed = lambda c: F.regexp_replace(c, r"^[\s,:]+|[\s,:]+$", "")
    without = trimmed(F.regexp_replace(bare, r"\s*\([^()]*\)", ""))
    names = F.array(*(F.struct(F.lit(w).alias("weight"), c.alias("name")) for w, c in (
        (2, without), (1, trimmed(bare)), (0, F.regexp_replace(without, r",[^,]*$", "")))))
    units = _extracted(said, rf"(?i){_UNITS}")
    lines = prose_orders(texts).select(
        "*", F.when(F.lower(units).isin("un", "una"), F.lit("1")).otherwise(units).try_cast("decimal(18,2)").alias("Quantity"),
        _extracted(said, _PRICE).alias("price"), _extracted(said, _TOTAL).alias("total"),
        F.coalesce(_extracted(said, _CATEGORY, 1), _extracted(said, _CATEGORY, 2)).alias("category"),
        F.coalesce(F.regexp_extract(said, r"(?i)^línea (\d+),", 1).try_cast("int"), (F.col("place") + 1).cast("int")).alias("OrderLineNumber"),
        F.inline(names))

    catalog = (product.where("ProductName is not null").groupBy(fold(F.trim("ProductName")).alias("known")).agg(
        F.sort_array(F.collect_list(F.struct("ProductID", F.trim("ProductName").alias("ProductName"), "BrandName", "CategoryName"))).alias("products")))
    same = F.filter("products", lambda p: fold(p.CategoryName) == fold("category"))
    read = lines.join(catalog, fold("name") == F.col("known"), "left").withColumn(
        "product", F.coalesce(F.try_element_at(same, F.lit(1)), F.col("products")[0]))

    def amounts(sign: str) -> Column:
        price, total = _amount(F.col("price"), sign), _amount(F.col("total"), sign)
        agree = F.coalesce(F.abs(price * F.col("Quantity") - total) <= 0.01, F.lit(False))
        lost = (F.col("price").isNotNull() & price.isNull()) | (F.col("total").isNotNull() & total.isNull())
        weight = F.when(agree, 4).otherwise(0) + F.when(F.col("decimals") == sign, 1).otherwise(0) - F.when(lost, 8).otherwise(0)
        return F.struct(weight.alias("weight"), price.alias("price"), total.alias("total"))

    weight = (F.when(F.col("product").isNotNull(), 8).otherwise(0) + F.when(F.size(same) > 0, 4).otherwise(0) + F.col("weight"))
    read = read.withColumn("amounts", F.greatest(amounts("."), amounts(",")))
    kept = ["CustomerName", "OrderNumber", "OrderDate", "OrderLineNumber", "brand", "category", "Quantity", "said", "name", "product", "amounts"]
    best = (read.groupBy("ProseKey", "order", "place").agg(F.max_by(F.struct(*kept), F.struct(weight, F.length("name"))).alias("r"))
            .select("ProseKey", "r.*"))
    complete = ((F.col("name") != "") & (F.col("Quantity") > 0)
                & (F.col("amounts.price").isNotNull() | F.col("amounts.total").isNotNull()))
    best = best.withColumn("complete", F.coalesce(complete, F.lit(False)))
    total = F.coalesce("amounts.total", F.round(F.col("amounts.price") * F.col("Quantity"), 2).cast("decimal(18,2)"))
    return best.where("complete").select(
        "ProseKey", "CustomerName", "OrderNumber", "OrderDate", "OrderLineNumber", "product.ProductID",
        F.coalesce("product.ProductName", "name").alias("ProductName"), F.coalesce("brand", "product.BrandName").alias("BrandName"),
        F.coalesce("product.CategoryName", "category").alias("CategoryName"), "Quantity",
        F.coalesce("amounts.price", F.round(total / F.col("Quantity"), 2).cast("decimal(18,2)")).alias("UnitPrice"),
        total.alias("LineTotal")), best.where("not complete").select("ProseKey", "OrderNumber", "said")


def stated_sums(texts: DataFrame) -> DataFrame:
    """The sum over all purchases that a text states, to check its lines against: ``ProseKey``, ``StatedTotal``."""
    said = _extracted("Text", rf"(?i)(?:acumulado|suma total|total general) de ({_NUMBER})")
    return texts.select("ProseKey", F.coalesce(_amount(said, "."), _amount(said, ",")).alias("StatedTotal")).where("StatedTotal is not null")


#: Typing mistakes that a name may have, and so many parts of it and one more that can't all be hit.
MISTAKES = 2


def _plain_name(name: Column | str) -> Column:
    return F.trim(F.regexp_replace(fold(name), r"\s+", " "))


def _parts(name: Column, length: Column, shifts: range) -> Column:
    """The parts of a name of ``length`` letters, as they stand in ``name`` if moved by ``shifts``."""
    found = []
    for k in range(MISTAKES + 1):
        start, end = (F.floor(length * i / (MISTAKES + 1)).cast("int") for i in (k, k + 1))
        found += [F.when(start + shift >= 0, F.struct(length.alias("length"), F.lit(k).alias("part"),
                                                      F.substr(name, start + shift + 1, end - start).alias("letters"))) for shift in shifts]
    return F.array_distinct(F.array_compact(F.array(*found)))


def prose_customers(texts: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer each purchase text is about, even if the name has up to two typing mistakes.

    Letter case, accents and extra spaces don't matter. Only customers at the smallest distance are
    candidates. ``status``: ``matched``, ``ambiguous`` (several candidates), ``not_found`` or ``no_name``.

    Names aren't compared with all customers: of three parts of a name, two mistakes leave one as it is,
    moved by two letters at most. So names meet under such a part, and the edit distance confirms them.
    """
    named = texts.select("ProseKey", F.when(F.col("Text").rlike(r"\S"), F.coalesce(
        *(_extracted(F.regexp_replace("Text", _ASKED_ONLY, ""), p) for p in _CUSTOMER))).alias("Name")).withColumn("typed", _plain_name("Name"))
    known = (customers.where("FirstName is not null and LastName is not null")
             .groupBy(_plain_name(F.concat("FirstName", F.lit(" "), "LastName")).alias("known"))
             .agg(F.count("*").alias("customers"), F.min("CustomerId").alias("CustomerId")))
    typed = named.where("Name is not null").select("typed").distinct()
    lengths = F.sequence(F.greatest(F.length("typed") - MISTAKES, F.lit(0)), F.length("typed") + MISTAKES)
    ours = typed.select("typed", F.explode(lengths).alias("n")).select("typed", F.inline(_parts(F.col("typed"), F.col("n"), range(-MISTAKES, MISTAKES + 1))))
    theirs = known.select("known", F.inline(_parts(F.col("known"), F.length("known"), range(1))))
    near = (ours.join(theirs, ["length", "part", "letters"]).select("typed", "known").distinct()
            .withColumn("distance", F.levenshtein("typed", "known", MISTAKES)).where("distance >= 0").join(known, "known")
            .groupBy("typed", "distance").agg(F.sum("customers").alias("candidates"), F.min("CustomerId").alias("CustomerId"))
            .groupBy("typed").agg(F.min(F.struct("distance", "candidates", "CustomerId")).alias("c")))
    status = (F.when(F.col("Name").isNull(), "no_name").when(F.col("c").isNull(), "not_found")
              .when(F.col("c.candidates") == 1, "matched").otherwise("ambiguous"))
    return named.join(near, "typed", "left").select(
        "ProseKey", "Name", status.alias("status"), F.when(F.col("c.candidates") == 1, F.col("c.CustomerId")).alias("CustomerId"),
        "c.distance", F.coalesce("c.candidates", F.lit(0)).cast("long").alias("candidates"))
