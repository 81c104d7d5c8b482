"""Page filtering by url: rules for parts of sites, and a list of blocked hosts.

The list is held as a cascade of Bloom filters. The first filter holds the
listed hosts; the second, those unlisted hosts of the corpus that the first takes
for listed; the third, the listed ones that the second takes for unlisted; and so on
until no host is mistaken. Since every host of the corpus was tried, looking a
host up in the cascade gives the exact answer for each page, at about ten
bits a listed host, without a join. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.storage import saved

#: Whose site may be read: host, with all its subdomains, and start of the path; the longest that fits wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Words that mark a host as unwanted when they stand between dots or hyphens of its name.
BLOCKED_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam"]
#: Bits that may be sent to every task (64 MB); beyond, hosts are joined with the list instead.
MOST_BITS = 1 << 29


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a url; both empty if it is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def hosts_with_words(hosts: DataFrame, words: list[str]) -> DataFrame:
    """Those ``host`` values that carry one of the words in their name."""
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))))


class _Filter:
    """One Bloom filter: its bits are a table of one row."""

    def __init__(self, keys: DataFrame, count: int, wrong: float, level: int):
        self.hashes = max(1, round(-log(wrong, 2)))
        self.words = ceil(count * self.hashes / log(2) / 64)
        self.level = level
        place = F.explode(F.array(*self._places()))
        filled = (keys.select(place.alias("place"))
                  .groupBy(F.expr("place div 64").alias("word"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")))
        every = keys.sparkSession.range(self.words).withColumnRenamed("id", "word").join(filled, "word", "left")
        row = every.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
        self.table = saved(row.select(F.col("all.bits").alias("bits")), "url-filter")

    def _places(self) -> list[Column]:
        return [F.pmod(F.xxhash64("host", F.lit(self.level), F.lit(k)), F.lit(self.words * 64)) for k in range(self.hashes)]

    def holds(self) -> Column:
        """Whether the filter takes ``host`` for one of its keys."""
        bits, found = self.table.scalar(), F.lit(True)
        for place in self._places():
            found = found & (F.getbit(F.get(bits, (place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return found


def cascade(hosts: DataFrame, listed: DataFrame) -> Column | None:
    """An expression that tells whether ``host`` is listed, right for every one of ``hosts``.

    Both tables have a column ``host``. None if the first filter would exceed ``MOST_BITS``.
    """
    inside = saved(listed.where("host is not null").distinct(), "listed-hosts")
    outside = saved(hosts.where("host is not null").distinct().join(inside, "host", "left_anti"), "other-hosts")
    filters: list[_Filter] = []
    size, others = inside.count(), outside.count()
    while size:
        wrong = min(0.5, max(size / (others + 1), 1e-6)) if not filters else 0.5
        if size * -log(wrong, 2) / log(2) > MOST_BITS:
            return None
        filters.append(_Filter(inside, size, wrong, len(filters)))
        inside, outside = saved(outside.where(filters[-1].holds()), "mistaken-hosts"), inside
        size = inside.count()
    answer = F.lit(len(filters) % 2 == 1)
    for level in range(len(filters) - 1, -1, -1):
        answer = F.when(~filters[level].holds(), level % 2 == 1).otherwise(answer)
    return answer


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str] | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Whether each page may be used, by its url.

    Returns a row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (the longest
    of ``rules`` that fits, or null) and ``verdict``: the rule's, or else ``block`` for
    the hosts in ``listed`` and ``allow`` for others. A null url, or one without ``://``,
    has an empty host and path. Other columns are ignored.
    """
    rules = RULES if rules is None else rules
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    blocked = cascade(parts.select("host"), listed.select("host"))
    if blocked is None:
        parts = parts.join(listed.select("host", F.lit(True).alias("blocked")).distinct(), "host", "left")
        blocked = F.coalesce("blocked", F.lit(False))
    verdict = F.lit(None).cast("string")
    for rule, what in rules.items():
        verdict = F.when(F.col("rule") == rule, what).otherwise(verdict)
    return (parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
            .withColumn("verdict", F.coalesce(verdict, F.when(blocked, "block").otherwise("allow")))
            .select("page_id", "host", "path", "rule", "verdict"))
