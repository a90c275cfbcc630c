"""Ranked lexical search: the best documents for every item of a set of queries.

Items and documents each form a tree whose nodes hold, for every term, the most that any member
has.  The sum over a pair of nodes bounds the score of every item and document below them, so a
pair goes no further once its bound is under the weakest k-th score among its items.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import written

# In UTF-8, every byte of a character beyond ASCII is 0x80 or more.
TERM = re.compile(rb"[0-9a-z\x80-\xFF]+")
RESULTS = 10
# Children of a tree's node.
ITEM_BRANCHES, DOCUMENT_BRANCHES = 8, 16
# Items are searched for in blocks of about so many terms, which every task holds.
TERMS_AT_ONCE = 200_000
# Documents of a tree times terms of the block: the numbers that a task holds at once.
CELLS = 1_000_000
# Documents whose term counts a task holds at once.
COUNTED_AT_ONCE = 500
# Parts of an item's candidates that are ranked apart first.
RANKING_PARTS = 64


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def item_terms(items: DataFrame, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The distinct terms of each item: (item_id, term).  Rows with one id are one item."""
    rows = items.select(F.col(item_column).alias("item_id"), F.col(text_column).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(text))) for text in batch.column("text").to_pylist()]
            of = np.repeat(np.arange(len(found)), [len(own) for own in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(of)), pa.array(chain.from_iterable(found), pa.binary())],
                names=["item_id", "term"])

    kind = rows.schema["item_id"].dataType.simpleString()
    return rows.mapInArrow(split, f"item_id {kind}, term binary").distinct()


def count_terms(documents: DataFrame, known: dict[bytes, int], id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """For every document with terms: how many there are, and which known ones how often."""
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, COUNTED_AT_ONCE) for whole in batches
                      for at in range(0, len(whole), COUNTED_AT_ONCE)):
            sizes, numbers, times = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                counts = Counter(map(known.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                numbers.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "times"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {kind}, n long, terms array<int>, times array<int>").where("n > 0")


class ItemTree:
    """Items by number, each a set of term numbers, in a tree of nodes with the terms of all below."""

    def __init__(self, items: list[np.ndarray]):
        # Terms are numbered from the most common one, so neighbours in this order are alike.
        order = sorted(range(len(items)), key=lambda item: items[item].tolist())
        nodes = [(np.array([item]), items[item], []) for item in order]
        while len(nodes) > 1:
            groups = [nodes[at:at + ITEM_BRANCHES] for at in range(0, len(nodes), ITEM_BRANCHES)]
            nodes = [(np.concatenate([members for members, _, _ in group]),
                      np.unique(np.concatenate([own for _, own, _ in group])), group) for group in groups]
        self.root = nodes[0]


class Best:
    """The best documents so far for every item; of equal scores, those with the smallest ids."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.found: list[list[tuple]] = [[] for _ in range(items)]
        self.weakest = np.zeros(items, np.int64)  # the k-th score, or 0 while there are fewer

    def add(self, item: int, scores: np.ndarray, ids: list) -> None:
        new = [(-score, doc_id is None, doc_id) for score, doc_id in zip(scores.tolist(), ids)]
        merged = sorted(self.found[item] + new, key=lambda hit: hit if hit[2] is not None else hit[:2])
        self.found[item] = merged[:self.most]
        if len(merged) >= self.most:
            self.weakest[item] = -self.found[item][-1][0]


class DocumentTree:
    """Documents whose nodes hold, for every term, the most that any document below scores."""

    def __init__(self, values: np.ndarray, ids: pa.Array):
        """``values`` has a row for each term and a column for each document."""
        # Documents with the same most common term, which tells their language, become neighbours.
        self.order = np.argsort((values > 0).argmax(axis=0), kind="stable")
        self.levels = [values[:, self.order]]
        while self.levels[-1].shape[1] > 1:
            starts = np.arange(0, self.levels[-1].shape[1], DOCUMENT_BRANCHES)
            self.levels.append(np.maximum.reduceat(self.levels[-1], starts, axis=1))
        self.ids = ids
        self.places = np.empty(len(ids), np.int64)
        self.places[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))

    def search(self, item_node: tuple, best: Best) -> None:
        """Find the best of these documents for all items below a node."""
        self._visit(item_node, len(self.levels) - 1, np.array([0]), best)

    def _visit(self, item_node: tuple, level: int, nodes: np.ndarray, best: Best) -> None:
        members, own, children = item_node
        bounds = self.levels[level][np.ix_(own, nodes)].sum(axis=0)
        near = (bounds > 0) & (bounds >= best.weakest[members].min())
        nodes, bounds = nodes[near], bounds[near]
        if not len(nodes):
            return
        if not children and not level:  # one item and single documents: the bounds are scores
            rows = self.order[nodes]
            first = np.lexsort((self.places[rows], -bounds))[:best.most]
            best.add(int(members[0]), bounds[first], self.ids.take(pa.array(rows[first])).to_pylist())
            return
        if level:
            nodes = (nodes[:, None] * DOCUMENT_BRANCHES + np.arange(DOCUMENT_BRANCHES)).ravel()
            nodes = nodes[nodes < self.levels[level - 1].shape[1]]
        for child in children or [item_node]:
            self._visit(child, max(level - 1, 0), nodes, best)


def _search_block(documents: DataFrame, block: DataFrame, most: int, id_column: str,
                  text_column: str) -> DataFrame | None:
    """Each task's best documents for the items of one block: (item_id, doc_id, score)."""
    items = block.groupBy("item_id").agg(F.collect_list("term").alias("terms")).toArrow()
    item_ids, item_lists = items["item_id"].combine_chunks(), items["terms"].to_pylist()
    known = {term: number for number, term in enumerate(sorted(set(chain.from_iterable(item_lists))))}
    vectors = written(count_terms(documents, known, id_column, text_column), "term-counts")
    texts, total = vectors.agg(F.count("*"), F.sum("n")).first()
    if not texts or not item_lists:
        return None
    df = np.zeros(len(known), np.int64)
    for number, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[number] = holders
    # Number the terms anew, the most common one first.
    common = np.argsort(-df, kind="stable")
    renumbered = np.empty(len(df), np.int64)
    renumbered[common] = np.arange(len(df))
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(n) + 1))) for n in df[common]], np.int64)
    tree = ItemTree([np.sort(renumbered[[known[term] for term in own]]) for own in item_lists])
    types = {name: frame.schema[name].dataType.simpleString() for name, frame in
             (("item_id", block), ("doc_id", vectors))}

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, doc_type = Best(len(item_lists), most), None
        size = max(1, CELLS // len(weights))
        for whole in batches:
            doc_type = whole.schema.field("doc_id").type
            for at in range(0, len(whole), size):
                batch = whole.slice(at, size)
                lists = batch.column("terms")
                row = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())
                term = renumbered[lists.flatten().to_numpy()]
                times = batch.column("times").flatten().to_numpy().astype(np.int64)
                long = 10 + 90 * batch.column("n").to_numpy() * texts // total
                values = np.zeros((len(weights), len(batch)), np.int64)
                values[term, row] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * long[row]))
                DocumentTree(values, batch.column("doc_id")).search(tree.root, best)
        hits = [(item, hit[2], -hit[0]) for item, own in enumerate(best.found) for hit in own]
        if hits:
            items, docs, scores = zip(*hits)
            yield pa.RecordBatch.from_arrays(
                [item_ids.take(pa.array(items)), pa.array(docs, doc_type), pa.array(scores, pa.int64())],
                names=["item_id", "doc_id", "score"])

    return vectors.mapInArrow(searched, f"item_id {types['item_id']}, doc_id {types['doc_id']}, score long")


def rank_documents(documents: DataFrame, items: DataFrame, most: int = RESULTS, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id",
                   item_text_column: str = "text") -> DataFrame:
    """The ``most`` best documents for every item: item_id, rank (from 1), doc_id and score.

    A document scores for each distinct term that it shares with the item: more for a rare term, for
    more occurrences and for a shorter document.  Equal scores rank by id.  Documents that share
    no term with an item are never returned for it.  Null and empty texts have no terms.  Items
    with one id, or without one, count as one item; repeated documents rank one after another.
    """
    wanted = written(item_terms(items, item_column, item_text_column), "item-terms")
    blocks = -(-wanted.count() // TERMS_AT_ONCE)
    hits = None
    for number in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        found = _search_block(documents, block, most, id_column, text_column)
        if found is not None:
            hits = hits.union(found) if hits else found
    if hits is None:
        kinds = wanted.schema["item_id"].dataType, documents.schema[id_column].dataType
        return documents.sparkSession.createDataFrame(
            [], f"item_id {kinds[0].simpleString()}, rank int, doc_id {kinds[1].simpleString()}, score long")

    def ranked(*groups: str) -> Column:
        return F.row_number().over(Window.partitionBy(*groups).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")))

    part = F.pmod(F.xxhash64("doc_id"), F.lit(RANKING_PARTS))
    parts = hits.withColumn("part", part).withColumn("rank", ranked("item_id", "part")).where(F.col("rank") <= most)
    return (parts.withColumn("rank", ranked("item_id")).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))
