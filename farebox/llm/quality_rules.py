"""Text quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.expressions import let

SPACE = r"[\x20\x09-\x0D]+"
OTHER_THAN_SYMBOLS = r"[^#*$%&|<>]+"
REPEAT_WINDOW = 8

# Frequent short words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "the of and to in is that it for was on are as with he be at by this from or an have not "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es "
    "de la le et les des en un du une que est pour qui dans par sur au avec il pas "
    "el y los se las del por con no su para al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds of ``measure``, an SQL expression over the counts; a null measure passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("enough words", "n_words", least=20),
    Rule("few repeated words", "100 * n_repeat_words - 30 * n_words", most=0),
)
RULES = (
    Rule("word length", "try_divide(word_chars, n_words)", least=2, most=15),
    Rule("few symbols", "try_divide(n_symbols, n_words)", most=0.5),
    Rule("few repeated lines", "try_divide(n_dup_lines, n_lines)", most=0.5),
    Rule("stop words", "try_divide(n_stop_words, n_words)", least=0.02),
)


def _repeated_words(words: Column) -> Column:
    """Words inside runs of eight that occur twice or more in the text, the first included."""
    last = F.size(words) - REPEAT_WINDOW

    def covered(hashes: Column) -> Column:
        # Sorting brings equal windows together; their places, sorted again, then cover words.
        pairs = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        repeated = let(pairs, lambda p: F.array_sort(F.transform(
            F.filter(F.transform(p, lambda x, i: F.struct(
                x["at"].alias("at"),
                (F.get(p, i - 1)["h"].eqNullSafe(x["h"])
                 | F.get(p, i + 1)["h"].eqNullSafe(x["h"])).alias("again"))),
                lambda x: x["again"]), lambda x: x["at"])))
        return let(repeated, lambda places: F.aggregate(
            F.transform(places, lambda at, i: F.least(
                F.lit(REPEAT_WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(REPEAT_WINDOW)))),
            F.lit(0), lambda total, step: total + step))

    windows = F.transform(F.sequence(F.lit(1), last + 1),
                          lambda at: F.xxhash64(F.slice(words, at, REPEAT_WINDOW)))
    return F.when(last < 1, F.lit(0)).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))))


def measures(text: Column) -> Column:
    """All counts of one text as a struct.  A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def counted(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, OTHER_THAN_SYMBOLS, "")).cast("long")
            .alias("n_symbols"),
            *let_lines(lines),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))).cast("long")
            .alias("n_stop_words"))

    return let(F.array_remove(F.split(text, SPACE), ""), counted)


def let_lines(lines: Column) -> list[Column]:
    """Lines that have a word, and how many of them equal an earlier one."""
    counts = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("all"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("again")))
    return [counts["all"].alias("n_lines"), counts["again"].alias("n_dup_lines")]


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a whole table of rules."""
    verdict = F.lit(True)
    for rule in rules:
        measure = F.expr(rule.measure)
        if rule.least is not None:
            verdict = verdict & F.coalesce(measure >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict = verdict & F.coalesce(measure <= rule.most, F.lit(True))
    return verdict


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count and judge every document's whole text.

    Returns doc_id, the counts, ``base_failed`` (under 20 words, or over 30 % of them in
    repeated runs) and ``kept``, true if the base rules and all ``rules`` pass.  A null or empty
    text has no words and fails.  Repeated rows are each judged.
    """
    counted = documents.select(F.col(id_column).alias("doc_id"),
                               measures(F.col(text_column)).alias("m")).select("doc_id", "m.*")
    return (counted.withColumn("base_failed", ~passes(BASE_RULES))
            .withColumn("kept", ~F.col("base_failed") & passes(rules)))
