"""Spelling groups against a plain comparison of all words."""

import random
import re
from collections import Counter

import pytest

from farebox.llm import spelling

SCHEMA = "word string, text string, n long, form string"


def edits(word, letters):
    """All strings one edit away."""
    for at in range(len(word) + 1):
        yield word[:at] + word[at + 1:]
        for letter in letters:
            yield word[:at] + letter + word[at:]
            yield word[:at] + letter + word[at + 1:]


def expected(texts):
    upper = {code: code + 32 for code in range(65, 91)}
    counts = Counter(run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(upper)))
    words = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    letters, near, form = sorted({letter for word in words for letter in word}), {}, {}
    for word in words:
        near[word] = {other for other in edits(word, letters) if other in words and other != word}
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 10 * words[word]:
            form[word] = best
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        yield word, n, len(near[word]), form.get(word), words.get(form.get(word)), root


@pytest.fixture(scope="module")
def texts():
    random.seed(11)
    # Words of few letters, so that many are near one another, in chains of growing frequency.
    words = ["".join(random.choices("abÉé", k=random.randint(6, 9))) for _ in range(600)]
    chain = ["variants"] * 400 + ["varriants"] * 40 + ["VARRIANT"] * 4 + ["varrianté × varrianté"]
    return [" ".join(random.choices(words, k=3000)), "-".join(chain), None, "", "漢字variants漢字 ", "x" * 2000,
            "x" * 2000, "x" * 1999 + "y " * 3 + "x" * 1999 + "y", "same row twice", "same row twice"]


@pytest.mark.parametrize("longest", [20_000, 5])
def test_groups_against_all_edits(spark, texts, monkeypatch, longest):
    monkeypatch.setattr(spelling, "LONGEST_LIST", longest)
    monkeypatch.setattr(spelling, "COMPARED_AT_ONCE", 300)
    documents = spark.createDataFrame([("clash", text, 1, "clash") for text in texts], SCHEMA).repartition(3)
    assert sorted(map(tuple, spelling.group_spellings(documents).collect())) == sorted(expected(texts))


def test_no_words(spark):
    for rows in ([], [("a", None, 1, "b"), ("a", "only short words", 1, "b")]):
        assert spelling.group_spellings(spark.createDataFrame(rows, SCHEMA)).count() == 0
