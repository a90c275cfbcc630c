"""Language identification with a blended-spectrum string kernel.

The kernel of two texts counts the character n-grams (1 to 4 letters) present in both and
divides by the root of their numbers of n-grams.  A Nystrom map over landmark texts turns it
into features for one ridge regression per language.  Landmarks, map and weights fold into one
matrix, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 4
HASHED_GRAMS = 1 << 14
BLOCK_LETTERS = 2000
ROWS_PER_PRODUCT = 512
# So many texts are held as arrays of letters at once, whatever the size of a worker's batch.
TEXTS_AT_ONCE = 512

# Bounds of the training sample: the model learns from at most this many texts of a language,
# chosen by a hash of their ids, and from at most so many characters of each.  A longer text gives
# that many pieces, one from each of its equal parts.
TRAINING_TEXTS = 400
TRAINING_CHARS = 20_000
TRAINING_PIECES = 10
# Each language's ids are first narrowed down in so many parts, so that the task which makes the
# final choice gets at most TRAINING_TEXTS ids of each part, however large the corpus is.
SAMPLE_PARTS = 64
LANDMARKS = 256
RIDGE = 0.1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter for each code point of the first plane, 0 for all that is no letter."""
    table = np.zeros(0x10000, np.uint32)
    for point in range(0x10000):
        char = chr(point)
        if unicodedata.category(char)[0] in "LM":
            table[point] = ord(char.lower()[0])
    return table


def has_letter(text: str | None) -> bool:
    """Whether the text has a letter; accents and other marks alone are none."""
    return any(map(str.isalpha, text or ""))


def letters(text: str | None) -> np.ndarray:
    """The text's letters and marks in lower case; each run of other characters becomes one 0."""
    if not text:
        return np.zeros(0, np.uint32)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    high = points >= 0x10000
    out = _letters()[np.where(high, 0, points)] if high.any() else _letters()[points]
    if high.any():
        out[high] = [ord(c) if c.isalpha() else 0 for c in map(chr, points[high])]
    gap = out == 0
    keep = np.ones(len(out), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    return out[keep]


def presence(block: np.ndarray, row: np.ndarray) -> None:
    """Set ``row`` to 1 at the hash of every n-gram of ``block``."""
    grams = np.zeros(len(block), np.uint32)
    for size in range(1, LONGEST_GRAM + 1):
        if len(block) < size:
            break
        grams = (grams[:len(block) - size + 1] + block[size - 1:]) * np.uint32(0x9E3779B1)
        grams ^= grams >> np.uint32(15)
        row[(grams * np.uint32(0x85EBCA6B)) >> np.uint32(18)] = 1


def blocks_of(text_letters: np.ndarray) -> list[np.ndarray]:
    """Blocks of about equal length that together cover the whole text."""
    parts = max(1, round(len(text_letters) / BLOCK_LETTERS))
    return np.array_split(text_letters, parts)


def products(blocks: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Normalised presence vectors times ``weights``, a bounded number of blocks at a time."""
    out = np.empty((len(blocks), weights.shape[1]), np.float32)
    for at in range(0, len(blocks), ROWS_PER_PRODUCT):
        part = blocks[at:at + ROWS_PER_PRODUCT]
        rows = np.zeros((len(part), HASHED_GRAMS), np.float32)
        for block, row in zip(part, rows):
            presence(block, row)
        norms = np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
        out[at:at + len(part)] = rows @ weights / norms
    return out


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column for each of ``languages``, for normalised presence vectors."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language and its score from 0 to 1 for each whole text."""
        names, scores = [], []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = self._predict_together(texts[at:at + TEXTS_AT_ONCE])
            names += some[0]
            scores += some[1]
        return names, scores

    def _predict_together(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        known = [i for i, text in enumerate(texts) if has_letter(text)]
        names, values = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not known or not self.languages:
            return names, values
        blocks = [blocks_of(letters(texts[i])) for i in known]
        scores = products([block for text in blocks for block in text], self.weights)
        starts = np.cumsum([0] + [len(text) for text in blocks[:-1]])
        means = np.add.reduceat(scores, starts) / np.array([[len(text)] for text in blocks])
        for i, mean in zip(known, means):
            best = int(mean.argmax())
            names[i] = self.languages[best]
            values[i] = float(np.clip((mean[best] + 1) / 2, 0, 1))
        return names, values


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Learn from labelled texts; those without a letter teach nothing."""
    pairs = [(block, label) for text, label in zip(texts, labels)
             for block in blocks_of(letters(text)) if block.any()]
    languages = sorted({label for _, label in pairs})
    if not pairs:
        return LanguageModel([], np.zeros((HASHED_GRAMS, 0), np.float32))
    targets = np.array([[1.0 if label == name else -1.0 for name in languages]
                        for _, label in pairs])
    # As many landmarks of each language, evenly spread over its blocks.
    share = max(1, LANDMARKS // len(languages))
    chosen = []
    for column in range(len(languages)):
        own = np.nonzero(targets[:, column] > 0)[0]
        chosen += own[np.linspace(0, len(own) - 1, min(share, len(own))).astype(int)].tolist()
    landmarks = np.zeros((len(chosen), HASHED_GRAMS), np.float32)
    for at, row in zip(chosen, landmarks):
        presence(pairs[at][0], row)
    landmarks /= np.sqrt(landmarks.sum(axis=1, keepdims=True))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-5 * values.max()
    to_features = landmarks.T @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    features = products([block for block, _ in pairs], to_features).astype(np.float64)
    # Every language weighs the same, however many blocks it has.
    weight = np.zeros(len(pairs))
    for column in range(len(languages)):
        own = targets[:, column] > 0
        weight[own] = 1 / own.sum()
    weighted = features * weight[:, None]
    gram = weighted.T @ features + RIDGE / len(pairs) * np.eye(features.shape[1])
    ridge = np.linalg.solve(gram, weighted.T @ targets)
    return LanguageModel(languages, to_features @ ridge.astype(np.float32))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def excerpt(text: Column, key: Column) -> Column:
    """The text, or pieces of its letters at places hashed from ``key`` if it is long."""
    plain = F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ")
    size = TRAINING_CHARS // TRAINING_PIECES
    part = F.floor(F.char_length(plain) / TRAINING_PIECES).cast("int")
    pieces = [F.substring(plain, part * number + 1 + F.pmod(
        F.xxhash64(key, F.lit(number)), part - size + 1).cast("int"), F.lit(size))
        for number in range(TRAINING_PIECES)]
    return (F.when(F.char_length(text) <= TRAINING_CHARS, text)
            .when(F.char_length(plain) <= TRAINING_CHARS, plain).otherwise(F.concat_ws(" ", *pieces)))


def train(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "lang") -> LanguageModel:
    """Fit a model on a bounded sample of the labelled documents that are not held out."""
    key, text, label = (F.col(c) for c in (id_column, text_column, label_column))

    def first_of(rows: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.xxhash64("key"), "key")
        return rows.withColumn("_nth", F.row_number().over(order)).where(
            F.col("_nth") <= TRAINING_TEXTS).drop("_nth")

    # Ids are picked first, so only the chosen texts are read to the driver.
    known = (documents.select(key.alias("key"), label.alias("label"),
                              F.char_length(text).alias("chars"))
             .where(F.col("label").isNotNull() & (F.col("chars") > 0)
                    & ~held_out(F.col("key")))
             .select("key", "label").distinct()
             .withColumn("_part", F.pmod(F.xxhash64("key"), F.lit(SAMPLE_PARTS))))
    picked = first_of(first_of(known, "label", "_part"), "label").select("key", "label")
    # A key that repeats gives one text, however often it does.
    sample = (documents.select(key.alias("key"), text.alias("text"), label.alias("label"))
              .where(F.char_length("text") > 0)
              .join(picked, ["key", "label"], "left_semi")
              .withColumn("text", excerpt(F.col("text"), F.col("key")))
              .groupBy("key", "label").agg(F.min("text").alias("text"))
              .orderBy("key", "label").collect())
    return fit([row["text"] for row in sample], [row["label"] for row in sample])


def predict_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` of every document, judged by its whole text.

    Long texts are scored in blocks whose scores are averaged.  A text that is null or has no
    letter gets ``und`` and 0.  Repeated rows are each judged.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, wanted: set[str] | None = None,
                    text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, whose language is known and wanted.

    Without ``wanted``, every learned language is kept and only texts without a letter go, also
    if the model has learned no language.
    """

    @F.pandas_udf("string")
    def language(texts):
        import pandas as pd
        return pd.Series(model.predict(texts.tolist())[0], dtype=object)

    @F.pandas_udf("boolean")
    def lettered(texts):
        import pandas as pd
        return pd.Series([has_letter(text) for text in texts], dtype=bool)

    if not wanted and not model.languages:
        return documents.where(lettered(F.col(text_column)))
    found = language(F.col(text_column))
    return documents.where(found.isin(sorted(wanted)) if wanted else found != UNDETERMINED)
