"""Shards by jump consistent hashing: adding a shard moves only the rows it takes over."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.ranks import numbered


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to ``shards`` - 1) of each 64-bit key, after Lamping and Veach."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    target = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        target[moving] = ((shard[moving] + 1) * (float(1 << 31) / step)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; equal keys share a shard, as do all null keys."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def shard_documents(documents: DataFrame, shards: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Place every document in a shard chosen from its id and the number of shards alone.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard``, the
    gapless place ``slot`` in the shard and ``grown_shard``, the shard after one more is
    appended: either the same or the new one.  A null text counts as empty.  Rows without an
    id share one shard, and repeated rows take a slot each.  Texts are never shuffled.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_column), shards).alias("shard"),
        shard_of(F.col(id_column), shards + 1).alias("grown_shard"))
    return numbered(rows, ["shard"], ["doc_id"], "slot")
