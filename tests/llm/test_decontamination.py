"""Quotes of a part of a benchmark passage."""

from farebox.llm import decontamination


def numbered(start, stop):
    return [f"w{i}" for i in range(start, stop)]


def test_long_quotes_count_whatever_their_share(spark):
    short, long = numbered(0, 59), numbered(100, 400)
    replaced = long[50:90]
    replaced[5] = replaced[20] = "other"
    held = {1: numbered(500, 520) + short[10:50] + numbered(600, 620), 2: long[:200], 3: replaced,
            4: short[:8] + numbered(700, 800), 5: long[290:] + numbered(700, 800)}
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in held.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    leaks = decontamination.find_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(1, 1), (2, 2), (3, 2)]
