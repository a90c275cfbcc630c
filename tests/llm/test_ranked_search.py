"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from farebox.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, score long, item_id long"


def split(text):
    return TERM.findall((text or "").translate({code: code + 32 for code in range(65, 91)}))


def expected(documents, items, most):
    counts = [(doc_id, Counter(split(text))) for doc_id, text in documents if split(text)]
    total = sum(sum(own.values()) for _, own in counts)
    holders = Counter(term for _, own in counts for term in own)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(split(text))
    for item, terms in wanted.items():
        scores = []
        for doc_id, own in counts:
            long = 10 + 90 * sum(own.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * long)) for t in terms if t in own)
            if score:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1):
            yield item, rank, doc_id, -score


@pytest.fixture(scope="module")
def tables():
    random.seed(4)
    words = [f"Wört{n}" for n in range(300)] + ["the", "of", "a1"]
    weights = [1] * 300 + [100] * 3
    text = lambda size: " ".join(random.choices(words, weights, k=size))
    documents = [(n, text(random.randint(1, 90))) for n in range(900)] + [(900, None), (901, ""), (902, "?! "),
                                                                         (903, text(30_000))]
    documents += [(1000 + n, "one equal text of wört7") for n in range(60)]
    items = [(n, text(12)) for n in range(70)] + [(80, None), (81, "unheard-of"), (82, "wört7"), (3, "wört8 again")]
    return documents, items


@pytest.mark.parametrize(("cells", "terms"), [(4_000_000, 200_000), (20_000, 150)])
def test_ranks_against_all_scores(spark, tables, monkeypatch, cells, terms):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", terms)
    documents, items = tables
    found = ranked_search.rank_documents(
        spark.createDataFrame([(*row, 5, 5) for row in documents], DOCUMENTS).repartition(3),
        spark.createDataFrame([(*row, 7) for row in items], "item_id int, text string, doc_id long"), 7)
    assert sorted(map(tuple, found.collect())) == sorted(expected(documents, items, 7))


def test_empty_tables_and_missing_ids(spark):
    items = spark.createDataFrame([(1, "a text"), (None, "text")], "item_id long, text string")
    documents = spark.createDataFrame([(None, "a text", 0, 0), (2, "a text", 0, 0), (2, "a text", 0, 0)], DOCUMENTS)
    assert ranked_search.rank_documents(documents.limit(0), items).count() == 0
    assert ranked_search.rank_documents(documents, items.limit(0)).count() == 0
    found = ranked_search.rank_documents(documents, items).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [
        (None, 1, 2), (None, 2, 2), (None, 3, None), (1, 1, 2), (1, 2, 2), (1, 3, None)]
