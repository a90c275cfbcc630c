"""Removal of documents that hold benchmark passages, found by spaced seeds.

A seed hashes some words of a short window and skips the others, so a replaced word does not
hide a passage as long as some window skips it.  Where a document and a passage share a seed,
all their words are compared on that alignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import written

# 1 marks the words that count.  Two masks with few common distances miss different changes.
MASKS = ("1101011", "1110010011")
# Part of a passage's words that a document must hold, in order, to count as holding it.
LEAST_SHARE = 0.7
# A quote counts whatever its share of the passage: so many words in a row, of which the first, the
# last and at least so many in all are equal.
QUOTE_WORDS, QUOTE_EQUAL = 13, 11


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; a null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(words, "")


def _seed(words: Column, at: Column, mask: str, number: int) -> Column:
    """Hash of the mask's words from position ``at``; null where the window passes the end."""
    used = [F.get(words, at + place) for place, bit in enumerate(mask) if bit == "1"]
    return F.when(at + len(mask) <= F.size(words), F.xxhash64(F.lit(number), *used))


def _seeds(rows: DataFrame, key: str) -> DataFrame:
    """All seeds of every text: (key, at, seed)."""
    spare = F.size("words") - min(map(len, MASKS))
    places = rows.select(key, "words", F.explode(
        F.when(spare >= 0, F.sequence(F.lit(0), F.greatest(spare, F.lit(0))))).alias("at"))
    seeds = F.array(*(_seed(F.col("words"), F.col("at"), mask, number)
                      for number, mask in enumerate(MASKS)))
    return places.select(key, "at", F.explode(seeds).alias("seed"))


def _quoted(shift: Column) -> Column:
    """Whether ``words``, moved by ``shift``, repeat a stretch of ``passage`` almost word for word."""

    def step(state: Column, at: Column) -> Column:
        # One bit for each of the last words, 1 where both texts have the same.
        same = F.coalesce(F.when(at + shift >= 0, F.get("words", at + shift) == F.get("passage", at)),
                          F.lit(False)).cast("int")
        last = (state["last"] * 2 + same).bitwiseAND(F.lit((1 << QUOTE_WORDS) - 1))
        ends = F.lit(1 << QUOTE_WORDS - 1 | 1)
        quote = (last.bitwiseAND(ends) == ends) & (F.bit_count(last) >= QUOTE_EQUAL)
        return F.struct(last.alias("last"), (state["found"] | quote).alias("found"))

    start = F.struct(F.lit(0).alias("last"), F.lit(False).alias("found"))
    return F.aggregate(F.sequence(F.lit(0), F.size("passage") - 1), start, step,
                       lambda state: state["found"])


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id",
               least_share: float = LEAST_SHARE) -> DataFrame:
    """Which documents hold which benchmark passages.

    Returns doc_id, item_id and ``share``, the part of the passage's words found in place.  A
    document holds a passage with ``least_share`` of its words, or with a long quote from it.
    Words inserted or lost within a passage only shift its alignment; all alignments of a pair
    count together.  Passages shorter than the shortest seed, null or empty texts and rows
    without an id match nothing.  Repeated rows are reported once.
    """
    texts = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).alias("item_id"), plain_words(F.col(text_column)).alias("words"))
    own = _seeds(texts.select("doc_id", plain_words(F.col("text")).alias("words")), "doc_id")
    known = _seeds(items, "item_id").select("item_id", F.col("at").alias("item_at"), "seed")
    hits = own.join(known, "seed").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    # Once written, the few hits have a known size, so that not all texts are shuffled to meet them.
    shifts = written(hits.groupBy("doc_id", "item_id").agg(F.collect_set("shift").alias("shifts")), "hits")
    compared = (shifts.join(texts, "doc_id").withColumn("words", plain_words(F.col("text")))
                .join(items.withColumnRenamed("words", "passage"), "item_id"))
    found = F.filter(
        F.sequence(F.lit(0), F.size("passage") - 1),
        lambda at: F.exists("shifts", lambda shift: F.when(
            at + shift >= 0, F.get("words", at + shift) == F.get("passage", at))))
    share = F.size(found) / F.size("passage")
    return (compared.where((share >= least_share) | F.exists("shifts", _quoted))
            .select("doc_id", "item_id", share.alias("share"))
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage.

    Every row is judged by its own text, whatever its id; null and empty texts stay.
    """
    texts = documents.select(F.xxhash64(text_column).alias("doc_id"), F.col(text_column).alias("text"))
    leaks = written(find_leaks(texts, benchmark).select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return documents.join(leaks, F.xxhash64(documents[text_column]) == leaks["leak"], "left_anti")
