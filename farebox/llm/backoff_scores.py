"""Language-model scores of documents by stupid backoff, computed with joins.

The units are ids of a public tokenizer, so a pair of them is an exact 32-bit key and the table
of single ids never has more rows than the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.packing import END_OF_DOCUMENT, WordTokens
from farebox.llm.storage import written

BACKOFF = 0.4
# A pair that one document alone holds is known only from the text that it scores, so it counts
# as unseen.
LEAST_DOCUMENTS = 2
# Ids of the vocabulary take 16 bits, so a pair takes 32.
ID_BITS = 16


# Texts taken together have numbers of this many bits.
TEXT_BITS = 16


def _pairs(texts: list[str | None], tokens: WordTokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct neighbouring pairs of each text, ordered by pair: the pairs, the numbers of their
    texts, and how often each occurs there."""
    encoded = [tokens.encode(text) for text in texts]
    ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64)
    # Every text ends with the end-of-document id, which therefore stands before the next one.
    pairs = np.concatenate(([END_OF_DOCUMENT], ids[:-1])) << ID_BITS | ids
    of = np.repeat(np.arange(len(encoded)), [len(data) // 4 for data in encoded])
    found, times = np.unique(pairs << TEXT_BITS | of, return_counts=True)
    return found >> TEXT_BITS, found & ((1 << TEXT_BITS) - 1), times


def _in_slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def exploded_pairs(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """A row for each distinct pair of neighbouring tokens in each document: doc_id, pair, times.

    Every text starts and ends with the end-of-document id, so an empty one has a pair too.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(Tokenizer.from_file(tokenizer_path))
        for batch in _in_slices(batches, 256):
            pairs, of, times = _pairs(batch.column("text").to_pylist(), tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of)), pa.array(pairs),
                 pa.array(times.astype(np.int32))],
                names=["doc_id", "pair", "times"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(exploded, f"doc_id {kind}, pair long, times int")


def pair_counts(documents: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """For each pair in the corpus: how often it was ``seen`` and in how many ``documents``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(Tokenizer.from_file(tokenizer_path))
        for batch in _in_slices(batches, 4096):
            pairs, _, times = _pairs(batch.column(0).to_pylist(), tokens)
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[first]), pa.array(np.add.reduceat(times, first)),
                 pa.array(np.diff(first, append=len(pairs)))],
                names=["pair", "seen", "documents"])

    partial = documents.select(F.col(text_column)).mapInArrow(
        summed, "pair long, seen long, documents long")
    return partial.groupBy("pair").agg(F.sum("seen").alias("seen"),
                                       F.sum("documents").alias("documents"))


def pair_scores(counts: DataFrame) -> DataFrame:
    """The log score of every pair: its share after the first token if several documents hold
    it, else ``BACKOFF`` times the share of its second token among all."""
    first, second = F.shiftright("pair", ID_BITS), F.col("pair").bitwiseAND(
        F.lit((1 << ID_BITS) - 1))
    # These have at most a row for each id of the vocabulary.
    context = counts.groupBy(first.alias("first")).agg(F.sum("seen").alias("of_first"))
    single = counts.groupBy(second.alias("second")).agg(F.sum("seen").alias("of_second"))
    total = counts.agg(F.sum("seen").alias("total"))
    return (counts.withColumns({"first": first, "second": second})
            .join(F.broadcast(context), "first").join(F.broadcast(single), "second")
            .join(F.broadcast(total)).select("pair", F.when(
                F.col("documents") >= LEAST_DOCUMENTS, F.log(F.col("seen") / F.col("of_first")))
                .otherwise(F.log(BACKOFF * F.col("of_second") / F.col("total"))).alias("score")))


def score_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Score every whole document by the pair counts of all documents.

    Returns doc_id, ``n_tokens`` (the end of the text included), ``log_score`` (the sum over its
    tokens) and ``mean_score``.  A null text counts as empty.  Repeated rows of one id, and rows
    without an id, are scored together.
    """
    if Tokenizer.from_file(tokenizer_path).get_vocab_size() > 1 << ID_BITS:
        raise ValueError("the vocabulary has more ids than a pair's key can tell apart")
    # A document sends each pair once, so even the most common pair has at most a row for each
    # document, and counts are summed before they are shuffled.
    pairs = exploded_pairs(documents, tokenizer_path, id_column, text_column)
    counts = written(pair_counts(documents, tokenizer_path, text_column), "pair-counts")
    return (pairs.join(pair_scores(counts).hint("shuffle_hash"), "pair")
            .groupBy("doc_id").agg(F.sum("times").alias("n_tokens"),
                                   F.sum(F.col("times") * F.col("score")).alias("log_score"))
            .withColumn("mean_score", F.col("log_score") / F.col("n_tokens")))
