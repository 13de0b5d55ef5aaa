"""Rule-based quality filtering as a short-circuit cascade.

A document is dropped by the first rule it breaks, so the order of the rules
changes the cost and not the outcome.  Cost and selectivity of each rule are
estimated on a sample; rules then run in the order of rejections per unit of
cost, and a rule is evaluated only for documents that all earlier ones passed.
Everything runs as Spark SQL expressions.

Rules: words are runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Null text has no words.  Every row is
judged by itself, so repeated rows get equal verdicts, and other columns are
ignored.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.llm.common import landed, read_documents

SYMBOLS = "#*$%&|<>"
WINDOW = 5
SAMPLE = 2000


@dataclass(frozen=True)
class Rule:
    """``breaks`` is SQL over ``text``, ``words`` and the counts of ``word_statistics``."""

    name: str
    breaks: str


RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.5 * size(filter(split(text, '\\n'), x -> x > ' '))"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("exclamations", "5 * regexp_count(text, '[!?]{2,}') > n_words"),
    Rule("capitals", "2 * length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > word_chars"),
    Rule("few_distinct_words", "size(array_distinct(words)) < least(0.1 * n_words, 4.5 * sqrt(n_words))"),
    Rule("no_letters", "size(filter(words, x -> x rlike '\\\\p{L}')) < 0.6 * n_words"),
)


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more.

    Windows are compared by 64-bit hashes.  Most texts repeat none, which a set
    of the hashes shows; else the places of the repeated ones come from a sort,
    and each covers the words up to the next, at most a whole window.
    """
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(hashes[i + k] for k in range(WINDOW))))

    def covered(found: Column) -> Column:
        pairs = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = _let(pairs, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])),
            lambda x: x["i"])))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    counted = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(
        windows(hashes), lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0))
        .otherwise(covered(found))))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(counted)


def word_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (empty for null), its ``words`` and the counts the rules use."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # The generator keeps later filters and projections from computing this again.
    row = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    return docs.select(F.inline(F.array(row))).select(
        "doc_id", "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE) -> list[Rule]:
    """``rules`` by rejections per second, measured on about ``sample`` documents.

    Only the order depends on the sample and on the clock.
    """
    total = docs.count()
    some = landed(word_statistics(docs.sample(min(1.0, sample / max(total, 1)), 17)), "rule-sample")

    def run(breaks: str) -> tuple[int, float]:
        began = time.perf_counter()
        count = some.agg(F.count_if(F.expr(breaks))).first()[0]
        return count, time.perf_counter() - began

    run("n_words < 0")
    idle = run("size(words) < 0 AND text = 'x'")[1]
    gain = {}
    for rule in rules:
        rejected, seconds = run(rule.breaks)
        gain[rule.name] = (rejected + 0.5) / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: (-gain[rule.name], rule.name))


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with ``broken_rule``, the first of ``rules`` that each row breaks, or null."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.breaks), F.lit(rule.name)).otherwise(verdict)
    return statistics.withColumn("broken_rule", verdict)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word counts of every document and whether the base limits and the rules keep it."""
    docs = read_documents(spark, tables_dir)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge(word_statistics(docs), order_rules(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("broken_rule").isNull()).alias("kept"), "broken_rule")
