"""Quality rules kept as a ledger: measurements and one failure bit for each rule.

Every rule is evaluated once. Policies, which name the rules that count, and ablations, which tell
what each rule of a policy changes, then need only the ledger's bits and no text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5

RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
"""Conditions under which a text fails, in the order of their bits. New rules go to the end."""

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "standard-1": tuple(RULES),
}
"""Named sets of rules. A policy is never changed; a revised one gets a new name."""


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more.

    Windows are hashed in order. Most texts repeat none, which a count of distinct hashes shows;
    only the others sort theirs to find where the repeated ones start."""
    hashes = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    return hashes


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) with the measurements that rules read; null has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = docs.select("doc_id", text.alias("text")).withColumn(
        "words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    with_lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = cut.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        with_lines.alias("lines"), repeated_words(F.col("words")).alias("windows"))
    doubled = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = hashed.withColumn("windows", F.when(doubled, placed))
    at = lambda i: F.get("windows", i)["h"]
    starts = F.array_sort(F.transform(
        F.filter("windows", lambda w, i: F.coalesce(w["h"] == at(i - 1), F.lit(False))
                 | F.coalesce(w["h"] == at(i + 1), F.lit(False))), lambda w: w["i"]))
    found = sorted_.withColumn("starts", starts)
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda total, s: F.struct((total["n"] + F.least(F.lit(WINDOW), s - total["last"])).alias("n"), s.alias("last")),
        lambda total: total["n"])
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def mask(rules: tuple[str, ...]) -> int:
    """The ledger bits of some rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the measurements, and ``failures``.

    ``failures`` has a bit for each of ``RULES``. Texts may be null, empty or of any length; a text
    without words fails ``few_words``. Repeated rows each get their own, and other columns of
    ``docs`` are ignored."""
    bits = [F.when(F.expr(condition), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
            for i, condition in enumerate(RULES.values())]
    return measured(docs).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """``rule, failed, failed_alone``: for each rule of the policy, the documents that fail it and
    those that would pass without it. An empty ledger gives zeros."""
    counted = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    names = POLICIES[policy]
    sums = []
    for name in names:
        bit = F.lit(mask((name,))).cast("long")
        sums += [F.count_if(counted.bitwiseAND(bit) != 0), F.count_if(counted == bit)]
    one = ledger.agg(F.array(*(F.struct(F.lit(name).alias("rule"), sums[2 * i].alias("failed"),
                                        sums[2 * i + 1].alias("failed_alone")) for i, name in enumerate(names)))
                     .alias("rules"))
    return one.select(F.inline("rules"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and verdicts of every one of ``documents``.

    ``base_failed`` applies the two base rules, ``kept`` the whole standard policy."""
    ledger = rule_ledger(read_table(spark, root, "documents"))
    return ledger.withColumns({"base_failed": ~passes("base"), "kept": passes("standard-1")})
