"""Document quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so policies (which rules reject a document) can change without reading a text again,
and the effect of leaving a rule out is a count over bit patterns.

Null and empty texts have no words: all their measurements are 0 and they fail ``too_few_words``.
Repeated rows are judged like any other row and stay repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import WORD, words

WINDOW_WORDS = 8
SYMBOLS = r"[#*$%&|<>]"

# Failure condition of each rule over the measurements; a rule's bit is its place in this list,
# so new rules go to the end.
RULES = (
    ("too_few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    ("duplicate_lines", "2 * n_dup_lines > n_lines"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << [name for name, _ in RULES].index(rule) for rule in self.rules)


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_windows"))
DEFAULT_POLICY = Policy("default-1", tuple(name for name, _ in RULES))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its columns as a struct), measurements, ``failed`` bits.

    Words repeated in windows are found inside each row: windows are compared by a 64-bit hash of
    their words, sorted with their positions, and only in documents that have equal ones.
    """
    doc = docs.select(F.struct("*").alias("doc"))
    content = F.coalesce(F.col("doc").getField(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD))
    measured = doc.select(
        "doc",
        words(content).alias("words"),
        lines.alias("lines"),
        F.regexp_count(content, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    ).select(
        "doc", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") >= WINDOW_WORDS,
            F.transform(
                F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)),
                lambda i: F.xxhash64(F.slice("words", i, F.lit(WINDOW_WORDS))),
            ),
        ).alias("windows"),
    )
    base = ["doc", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    ordered = measured.select(
        *base,
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform(
                "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ).alias("ordered"),
    )
    result = ordered.select(*base, _covered(_repeated_starts("ordered")).alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0))
            for bit, (_, rule) in enumerate(RULES)]
    judged = result.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))
    # The counts go to query listeners. They also keep filters on ``failed`` above this point:
    # moved below it, a filter would evaluate all measurements again for every word.
    return judged.observe("quality_rules", F.count("*").alias("documents"),
                          F.count_if(F.col("failed") != 0).alias("failing"))


def _repeated_starts(ordered: str) -> Column:
    """Ascending starts of the windows whose hash has an equal neighbour in ``ordered``."""
    def has_twin(window: Column, i: Column) -> Column:
        before = F.get(F.col(ordered), i - 1)["hash"]
        after = F.get(F.col(ordered), i + 1)["hash"]
        return before.eqNullSafe(window["hash"]) | after.eqNullSafe(window["hash"])

    return F.sort_array(F.transform(F.filter(ordered, has_twin), lambda w: w["at"]))


def _covered(starts: Column) -> Column:
    """Words covered by the windows at ``starts``; 0 for null."""
    def add(state: Column, start: Column) -> Column:
        new = F.least(F.lit(WINDOW_WORDS), start - state["last"])
        return F.struct((state["words"] + new).alias("words"), start.alias("last"))

    nothing = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    total = F.aggregate(starts, nothing, add, lambda state: state["words"])
    return F.coalesce(total, F.lit(0)).cast("long")


def rejected(policy: Policy) -> Column:
    """Whether ``policy`` rejects a ledger row."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def kept_documents(docs: DataFrame, policy: Policy = DEFAULT_POLICY, text: str = "text") -> DataFrame:
    """The documents that ``policy`` accepts, with their own columns."""
    return ledger(docs, text).filter(~rejected(policy)).select("doc.*")


def ablations(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each rule of ``policy`` adds: ``rule, failing, only_this_rule``.

    ``failing`` counts the documents that fail the rule, ``only_this_rule`` those that the policy
    would keep without it. Documents are first counted per bit pattern, so the second step sees
    at most two to the number of rules rows.
    """
    patterns = rows.groupBy(
        F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("pattern")
    ).agg(F.count("*").alias("documents"))
    rules = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
        for bit, (name, _) in enumerate(RULES) if name in policy.rules
    ])
    return (
        patterns.select("pattern", "documents", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("documents"))
                  .otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("documents"))
                  .otherwise(0)).alias("only_this_rule"),
        )
    )


def failures_by(rows: DataFrame, column: str) -> DataFrame:
    """Per value of document column ``column``: rules that some and that all documents fail."""
    return rows.groupBy(F.col("doc").getField(column).alias("value")).agg(
        F.bit_or("failed").alias("failed_by_some"), F.bit_and("failed").alias("failed_by_all"))
