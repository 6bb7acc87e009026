"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per
failed rule; a policy is a set of rules. Applying another policy, or asking what a rule costs,
then works on the bits alone and reads no text.

To measure repetition, the three-word windows of a text are hashed and sorted with their
positions inside the row, so a text never leaves its row and nothing is shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "little_text": "2 * n_words + n_unspaced < 100",
    "symbols_in_text": "20 * n_symbols > 2 * n_words + n_unspaced",
    "long_words": "word_chars < 2 * n_words or 2 * word_chars > 15 * (2 * n_words + n_unspaced)",
}
"""Rules by name, in the order of their bits, as conditions on the measurements.

The last three count two characters of a script written without spaces as a word. On other texts they
equal few_words, symbols and word_length.
"""

BASE = ("few_words", "repeated_words")

POLICIES = {
    "v1": BASE,
    "v2": (*BASE, "symbols", "duplicate_lines", "word_length", "capitals"),
    "any_script": ("repeated_words", "duplicate_lines", "capitals", "little_text", "symbols_in_text", "long_words"),
}
"""Versioned sets of rules; a document is kept if it fails none of them."""

UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"
"""Characters of scripts that put no spaces between words."""

SPACE = r"[\x20\x09-\x0D]+"


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _chars_without(text: str, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, F.lit(pattern), F.lit(""))).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with a struct column `measured`."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    split = docs.select(kept, text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = split.withColumn("windows", F.expr("""
        case when size(words) < 3 then array() else
        transform(sequence(0, size(words) - 3), i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))) end"""))
    # only texts with a repeated window are looked at further
    ordered = windows.withColumn("ordered", F.expr("""
        case when size(array_distinct(windows)) < size(windows)
        then sort_array(transform(windows, (h, i) -> struct(h as h, i as i))) else array() end"""))
    repeated = ordered.withColumn("places", F.expr("""
        sort_array(transform(filter(transform(ordered, (w, k) -> struct(w.i as i,
            coalesce(w.h = get(ordered, k - 1).h, false) or coalesce(w.h = get(ordered, k + 1).h, false) as again)), w -> w.again), w -> w.i))"""))
    # explode keeps later filters from being moved below, where they would measure each text again and again
    return repeated.select("row", F.explode(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - _chars_without("text", r"[#*$%&|<>]+")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(places, struct(0L as total, -3 as last), (a, p) -> struct(a.total + least(3, p - a.last) as total, p as last), a -> a.total)").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.char_length("text") - _chars_without("text", "[A-Z]+")).alias("n_capitals"),
        # texts of ASCII alone have none
        F.when(F.octet_length("text") == F.char_length("text"), 0).otherwise(F.char_length("text") - _chars_without("text", UNSPACED)).cast("long").alias("n_unspaced"),
    ))).alias("measured"))


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per row of docs: `row` (the whole row), `measured`, and `failed`, a bit for every rule it fails.

    A null or empty text has no words and so fails `few_words`. Rows are judged one by one:
    null or repeated ids and further columns make no difference.
    """
    bits = [F.when(F.expr(re.sub(r"\b(n_\w+|word_chars)\b", r"measured.\1", rule)), 1 << bit).otherwise(0).cast("long") for bit, rule in enumerate(RULES.values())]
    return measure(docs, text_col).withColumn("failed", reduce(Column.bitwiseOR, bits))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For every rule of a policy: how many rows fail it, and how many would be kept without it.

    The ledger is first reduced to one count per combination of bits, at most 2 ** rules rows.
    """
    mask = policy_mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]))).alias("r")
    return counts.select("bits", "count", rules).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("kept_without"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", policy: str = "v2") -> DataFrame:
    """Per row of docs its id, the measurements, `base_failed`, `kept` under the policy and the failed bits."""
    return rule_ledger(docs, text_col).select(
        F.col("row").getField(id_col).alias(id_col), "measured.n_words", "measured.word_chars", "measured.n_symbols", "measured.n_dup_lines",
        "measured.n_repeat_words", (~passes("v1")).alias("base_failed"), passes(policy).alias("kept"), "failed")


def keep_good(docs: DataFrame, text_col: str = "text", policy: str = "v2") -> DataFrame:
    """The rows of docs that fail no rule of the policy, unchanged."""
    return rule_ledger(docs, text_col).where(passes(policy)).select("row.*")
