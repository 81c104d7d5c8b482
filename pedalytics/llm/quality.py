"""Document quality by weak supervision.

Simple rules look at a document's counts. Each votes for good or bad text, or
abstains. No rule is trusted in advance: expectation-maximisation estimates
how often each is right on good and on bad documents, from how the rules agree over
the whole corpus, and every document gets the probability that it is good.

The estimation works on the distinct combinations of votes, at most three to the
power of the number of rules, however many documents there are. Everything that looks at
documents runs in Spark's own expressions. Every kind of fault is looked at by two rules or
more: one that no other ever agrees with would pass for a poor rule.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log
from string import punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.storage import saved

WINDOW = 5
SPACE = "[\\x09-\\x0D ]+"
SYMBOLS = "#*$%&|<>"
#: Estimation ends when no probability moves by more than this.
TOLERANCE = 1e-5

#: Rule: when it votes for good text and when for bad; otherwise it abstains.
RULES = {
    "length": ("n_words >= 50", "n_words < 20"),
    "word_length": ("word_chars / n_words between 3 and 10", "word_chars / n_words not between 2 and 14"),
    "symbols": ("n_symbols / n_words < 0.02", "n_symbols / n_words > 0.1"),
    "repeated_lines": ("n_dup_lines / n_lines < 0.05", "n_dup_lines / n_lines > 0.3"),
    "repeated_words": ("n_repeat_words / n_words < 0.05", "n_repeat_words / n_words > 0.15"),
    "punctuation": ("n_marks / word_chars < 0.05", "n_marks / word_chars > 0.1"),
    "shouting": ("(n_capitals + n_shouts) / word_chars < 0.1", "(n_capitals + n_shouts) / word_chars > 0.3"),
}


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("bigint")


def _repeated_words(words: Column) -> Column:
    """Words in windows of five that stand twice or more in the text."""

    def of_windows(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda s: F.transform(
            F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1).h == x.h, F.lit(False))
                     | F.coalesce(F.get(s, i + 1).h == x.h, F.lit(False))), lambda x: x.i))
        covered = F.aggregate(
            F.sort_array(twice), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a.n + WINDOW - F.greatest(a.end - i, F.lit(0))).alias("n"), (i + WINDOW).alias("end")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered.n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))))
    return _let(windows, of_windows)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over every whole text: words, their characters, symbols, repeated lines and words, capitals."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, SPACE, "") != "")
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        _let(words, lambda w: F.struct(F.size(w).alias("words"), _repeated_words(w).alias("repeated"))).alias("w"),
        F.char_length(F.translate(text, "\t\n\x0b\f\r ", "")).cast("bigint").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"),
        _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"), _count_of(text, "!").alias("n_shouts"),
        _count_of(text, punctuation).alias("n_marks"))
    return counted.select(
        "doc_id", F.col("w.words").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
        (F.col("l.all") - F.col("l.distinct")).cast("bigint").alias("n_dup_lines"),
        F.col("w.repeated").cast("bigint").alias("n_repeat_words"),
        F.col("l.all").cast("bigint").alias("n_lines"), "n_capitals", "n_shouts", "n_marks")


def _probability(prior: float, right: dict[str, tuple[float, float]]) -> Column:
    """Probability that a document is good, given its votes.

    ``right`` has, for each rule, how often it votes for good on good and on bad documents.
    """
    odds = F.lit(log(prior / (1 - prior)))
    for rule, (good, bad) in right.items():
        odds = odds + (F.when(F.col(rule), log(good / bad)).when(~F.col(rule), log((1 - good) / (1 - bad))).otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def estimate(patterns: list[tuple[dict[str, bool | None], int]]) -> tuple[float, dict[str, tuple[float, float]]]:
    """Share of good documents and how often each rule votes for good on good and on bad ones.

    ``patterns`` has every combination of votes, None where a rule abstains, and how many documents have it. Every share
    starts from one made-up document on either side, so none becomes 0 or 1.
    """
    prior, right = 0.8, dict.fromkeys(RULES, (0.95, 0.5))
    moved = 1.0
    while patterns and moved > TOLERANCE:
        good_for, bad_for = ({rule: [1.0, 1.0] for rule in RULES} for _ in range(2))  # votes against, votes for
        good = total = 0.0
        for votes, n in patterns:
            odds = log(prior / (1 - prior))
            for rule, vote in votes.items():
                if vote is not None:
                    yes, no = right[rule]
                    odds += log(yes / no) if vote else log((1 - yes) / (1 - no))
            part = n / (1 + exp(-odds))
            good, total = good + part, total + n
            for rule, vote in votes.items():
                if vote is not None:
                    good_for[rule][vote] += part
                    bad_for[rule][vote] += n - part
        now = {rule: (good_for[rule][1] / sum(good_for[rule]), bad_for[rule][1] / sum(bad_for[rule])) for rule in RULES}
        new = (good + 1) / (total + 2)
        moved = max(abs(new - prior), *(abs(a - b) for rule in RULES for a, b in zip(now[rule], right[rule])))
        prior, right = new, now
    return prior, right


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, probability of good quality and verdict for every document.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 10 words, or over a fifth of
    the words in repeated windows of five), ``kept`` (the base rules hold and the
    document is more likely good than bad) and ``quality``, that probability. A
    null or empty text has no words and fails. Other columns are ignored.
    """
    measured = measures(docs, id_col, text_col)
    vote = {rule: F.when(F.expr(good), True).when(F.expr(bad), False) for rule, (good, bad) in RULES.items()}
    # With ANSI errors on, nothing may be divided by a count of 0 words.
    voted = saved(measured.withColumns({rule: F.when(F.col("n_words") > 0, v) for rule, v in vote.items()}), "quality-votes")
    patterns = voted.where("n_words > 0").groupBy(*RULES).agg(F.count("*").alias("n")).collect()
    prior, right = estimate([({rule: row[rule] for rule in RULES}, row.n) for row in patterns])
    return (voted.withColumn("quality", F.when(F.col("n_words") > 0, _probability(prior, right)).otherwise(0.0))
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "quality"))
