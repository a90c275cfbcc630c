"""Spelling variants: words that are one letter away from a far more frequent word.

The vocabulary is scanned in sorted order.  Words with a common beginning share the rows of their
edit matrix up to the end of that beginning, and a stretch of the list is skipped as soon as its
common beginning is more than one edit away.  One edit leaves two thirds of a word as they are,
so only words that agree there are brought together, in lists of bounded length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import written

# Letters are A-Z, a-z and U+00C0 to U+00FF, so Latin-1 holds a word in one byte a letter.
LATIN = "ISO-8859-1"
LEAST_LENGTH, LEAST_COUNT = 7, 2
# A word is a variant of a near word that is at least so many times as frequent.
RATIO = 10
# Parts that a word is cut into; an edit changes only one of them.
PARTS = 3
# Lists with more words than this are divided further, unless just one letter is free in them.
LONGEST_LIST = 20_000
# Words that a task counts, and words that it compares, before it passes results on.
COUNTED_AT_ONCE, COMPARED_AT_ONCE = 400_000, 100_000


def count_words(documents: DataFrame, text_column: str = "text",
                least_length: int = LEAST_LENGTH) -> DataFrame:
    """Occurrences of every word of ``least_length`` letters or more: (word in Latin-1, n)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % least_length)
        counts: Counter[bytes] = Counter()

        def taken() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Other characters become question marks; lower() changes only A-Z in bytes.
                counts.update(word.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield taken()
        yield taken()

    found = documents.select(F.col(text_column)).mapInArrow(counted, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _divided(rows: DataFrame) -> DataFrame:
    """Put each word into one list for each part of its free letters.

    ``rows`` has word, n, ``size`` and the free letters ``low`` to ``high``.  A list holds words of
    ``size`` letters and of one more that agree before and behind the free letters.
    """
    width = F.col("high") - F.col("low")
    cuts = [F.col("low") + F.floor(width * part / PARTS).cast("int") for part in range(PARTS + 1)]

    def part(low: Column, high: Column) -> Column:
        behind = F.col("size") - high
        return F.struct(
            F.xxhash64("size", low, high, F.substring("word", F.lit(1), low),
                       F.substring("word", F.length("word") - behind + 1, behind)).alias("list"),
            low.alias("low"), high.alias("high"))

    parts = F.array(*(part(low, high) for low, high in zip(cuts, cuts[1:])))
    return (rows.select("word", "n", "size", F.explode(parts).alias("part"))
            .select("part.*", "word", "n", "size").where("low < high"))


def _lists(words: DataFrame) -> DataFrame:
    """Lists of words that may be one edit apart, none of them of unbounded length."""
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1))
    rows = _divided(words.select("word", "n", sizes.alias("size"), F.lit(0).alias("low"))
                    .withColumn("high", F.col("size")))
    ready = None
    while True:
        long_lists = written(rows.where("high - low > 1").groupBy(F.col("list").alias("long"))
                             .agg(F.count("*").alias("words"))
                             .where(F.col("words") > LONGEST_LIST).select("long"), "long-lists")
        if long_lists.isEmpty():
            return ready.unionByName(rows) if ready else rows
        same = F.col("list") == F.col("long")
        short = rows.join(long_lists, same, "left_anti")
        ready = ready.unionByName(short) if ready else short
        rows = _divided(rows.join(long_lists, same, "left_semi"))


class SortedWords:
    """A sorted list of words in Latin-1, compared letter by letter with NumPy."""

    def __init__(self, words: pa.Array, lists: np.ndarray):
        starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset:][:len(words) + 1].astype(np.int64)
        self.letters = np.frombuffer(words.buffers()[2] or b"\0", np.uint8)
        self.starts, self.lengths = starts[:-1], np.diff(starts)
        self.first = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]][:len(lists)])
        self.shared = self._shared_beginnings()

    def letter(self, word: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        """The word's letter at a place, or 0 outside the word."""
        inside = (at >= 0) & (at < self.lengths[word])
        return np.where(inside, self.letters[np.where(inside, self.starts[word] + at, 0)], 0)

    def _shared_beginnings(self) -> np.ndarray:
        """How many first letters each word shares with the one before it; -1 begins a list."""
        shared = np.zeros(len(self.lengths), np.int64)
        shared[self.first] = -1
        equal, depth = np.flatnonzero(shared == 0), 0
        while len(equal):
            own = self.letter(equal, depth)
            equal = equal[(own > 0) & (own == self.letter(equal - 1, depth))]
            depth += 1
            shared[equal] = depth
        return shared

    def near(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of one list that are exactly one edit apart, in both directions.

        Returns the words, their near words and the place of the first difference.
        """
        ends = np.r_[self.first[1:], len(self.lengths)]
        sizes = ends - self.first
        many = np.repeat(sizes > 1, sizes)
        word = np.flatnonzero(many)
        # Every word starts with its whole list.  ``low`` to ``high`` is a stretch with a common
        # beginning; less, same and more are the edits between that beginning and the word's
        # first letters: one letter fewer, as many, and one more.
        low, high = np.repeat(self.first, sizes)[many], np.repeat(ends, sizes)[many]
        less, same, more = (np.full(len(word), edits, np.int8) for edits in (2, 0, 1))
        apart = np.zeros(len(word), np.int64)
        heads, depth, found = np.arange(len(self.lengths)), 0, []
        while len(word):
            longer = self.lengths[word] - depth
            edits = np.select([longer == -1, longer == 0, longer == 1], [less, same, more], 2)
            hit = (self.lengths[low] == depth) & (edits == 1)
            found.append((word[hit], low[hit], np.where(same[hit] == 0, depth, apart[hit])))
            # Go on to each stretch with one more common letter.
            heads = heads[self.lengths[heads] > depth]
            branches = heads[self.shared[heads] <= depth]
            begin = np.searchsorted(branches, low)
            number = np.searchsorted(branches, high) - begin
            of = np.repeat(np.arange(len(word)), number)
            at = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number) + begin[of]
            word, low, high = word[of], branches[at], np.minimum(np.r_[branches[1:], len(self.lengths)][at], high[of])
            letter = self.letter(low, depth)
            was_less, was_same, was_more = less[of], same[of], more[of]
            less = np.minimum(was_less + (letter != self.letter(word, depth - 1)), was_same + 1)
            same = np.minimum(np.minimum(was_same + (letter != self.letter(word, depth)), was_more + 1), less + 1)
            more = np.minimum(was_more + (letter != self.letter(word, depth + 1)), same + 1)
            apart = np.where((was_same == 0) & (same > 0), depth, apart[of])
            alive = np.minimum(np.minimum(less, same), more) <= 1
            word, low, high, apart = word[alive], low[alive], high[alive], apart[alive]
            less, same, more = less[alive], same[alive], more[alive]
            depth += 1
        if not found:
            return word, low, apart
        return tuple(np.concatenate(column) for column in zip(*found))


def _compared(table: pa.Table) -> pa.RecordBatch:
    """The near words of each word in some whole lists: their number and the most frequent one."""
    table = table.combine_chunks()
    lists, n, size, low, high = (table.column(name).to_numpy() for name in ("list", "n", "size", "low", "high"))
    words = table.column("word").combine_chunks()
    words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
    ordered = SortedWords(words, lists)
    word, near, apart = ordered.near()
    # A pair can meet in several lists.  It counts where its first difference is a free letter.
    here = ((np.minimum(ordered.lengths[word], ordered.lengths[near]) == size[word]) & (apart >= low[word])
            & ((apart < high[word]) | (high[word] == size[word])))
    word, near = word[here], near[here]
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(word[first])), pa.array(np.diff(np.r_[first, len(word)]), pa.int64()),
         pa.array(n[near[first]]), words.take(pa.array(near[first]))],
        names=["word", "n_near", "top_n", "top"])


def near_words(words: DataFrame) -> DataFrame:
    """For words with near ones: how many, and the most frequent; a word can have several rows."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= COMPARED_AT_ONCE:
                table = pa.Table.from_batches(held)
                lists = table.column("list").to_numpy()
                whole = int(np.searchsorted(lists, lists[-1]))  # the last list may go on
                if whole:
                    yield _compared(table.slice(0, whole))
                    held = table.slice(whole).combine_chunks().to_batches()
        if sum(map(len, held)):
            yield _compared(pa.Table.from_batches(held))

    return (_lists(words).repartition("list").sortWithinPartitions("list", "word")
            .mapInArrow(compared, "word binary, n_near long, top_n long, top binary"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: (word, root).  Each pass doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("via"), F.col("root").alias("next"))
        if roots.join(onward, roots["root"] == onward["via"], "left_semi").isEmpty():
            return roots
        roots = written(roots.join(onward, roots["root"] == onward["via"], "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(documents: DataFrame, text_column: str = "text", least_length: int = LEAST_LENGTH,
                    least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Group the words of a corpus by the spelling that they vary.

    Words are runs of Latin letters with A-Z lower-cased, at least ``least_length`` letters long
    and found ``least_count`` times or more.  Words are near when one inserted, deleted or replaced
    letter turns one into the other.

    Returns word, n (occurrences), n_near (near words), form (the most frequent near word, the
    smallest of equals, if it is ``ratio`` times as frequent), form_n and root (the last form
    reached from the word, or the word itself).  Null and empty texts have no words; repeated
    rows count again; other columns are ignored.
    """
    words = written(count_words(documents, text_column, least_length)
                    .where(F.col("n") >= least_count), "words")
    near = near_words(words)
    none = F.lit(None)
    both = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), none.cast(
        "struct<less:bigint,form:binary>").alias("top")).union(near.select(
            "word", none.cast("long"), "n_near", F.struct((-F.col("top_n")).alias("less"), F.col("top").alias("form"))))
    found = both.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
                                     F.min("top").alias("top"))
    frequent = -F.col("top.less") >= ratio * F.col("n")
    forms = written(found.select(
        "word", "n", "n_near", F.when(frequent, F.col("top.form")).alias("form"),
        F.when(frequent, -F.col("top.less")).alias("form_n")), "spellings")
    roots = _roots(forms.where("form is not null")).select(F.col("word").alias("variant"), "root")

    def text(word: Column) -> Column:
        return F.decode(word, LATIN)

    return forms.join(roots, forms["word"] == roots["variant"], "left").select(
        text(F.col("word")).alias("word"), "n", "n_near", text(F.col("form")).alias("form"), "form_n",
        text(F.coalesce("root", "word")).alias("root"))
