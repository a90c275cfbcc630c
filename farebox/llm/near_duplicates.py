"""Near duplicates by b-bit MinHash: bands propose pairs, packed low bits sift them, and full
shingle sets confirm them.

Texts with equal shingle sets form one class first, so copies cost nothing further.  Within a
bucket of a band, every class is compared with the smallest one; that joins most near copies.
Classes that look alike form clusters.  In a cluster, those that are still apart are compared
with the others tile by tile; across clusters, those that share a bucket are.  No pair that
shares a band is left out, and large groups of alike texts never expand into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.key_filter import flag_keys
from farebox.llm.storage import written
from farebox.llm.words import WordHashes, lower_words, mixed, shingle_set

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85

MINIMA = 144
# Part of the pairs right at the limit of similarity that may share no band.
MISSED = 2e-5
LOW_BITS = 2
# Pairs are sifted out only where their estimate is so many standard deviations below the limit.
SIFT_DEVIATIONS = 5
TILE = 256

_RANDOM = np.random.default_rng(20_240_229)
FACTORS = (_RANDOM.integers(0, 1 << 31, MINIMA, np.uint32) * 2 + 1).astype(np.uint32)[:, None]
SHIFTS = _RANDOM.integers(0, 1 << 32, MINIMA, np.uint32)[:, None]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, np.uint32(0xFFFFFFFF))
    for at in range(0, len(low), 512):
        np.minimum(least, (FACTORS * low[at:at + 512] + SHIFTS).min(axis=1), out=least)
    return least


def banding(percent: int) -> tuple[int, int]:
    """Number of bands, and of minima in each, that find pairs of ``percent`` % similarity.

    Long bands propose fewer unlike pairs, so they are as long as ``MISSED`` allows: 24 bands of
    6 at 85 %, 28 bands of 5 at 80 %.
    """
    for rows in range(MINIMA, 1, -1):
        if (1 - (percent / 100) ** rows) ** (MINIMA // rows) <= MISSED:
            return MINIMA // rows, rows
    return MINIMA, 1


def sift_floor(percent: int) -> float:
    """The least estimate that a pair of ``percent`` % similarity can be expected to have."""
    chance = 1 / 2 ** LOW_BITS
    equal = percent / 100 * (1 - chance) + chance
    return percent / 100 - SIFT_DEVIATIONS * (equal * (1 - equal) / MINIMA) ** 0.5 / (1 - chance)


def band_keys(least: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of minima; equal keys come from the same band only."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in least[:bands * rows].reshape(bands, rows).T.astype(np.uint64):
        keys = mixed(keys * np.uint64(0x100000001B3) + column)
    return keys.view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima: for each bit, the words that hold it for 64 minima each."""
    spread = (least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    planes = [np.packbits((spread >> np.uint32(20 + bit)) & np.uint32(1)) for bit in range(LOW_BITS)]
    padded = [np.pad(plane, (0, -len(plane) % 8)) for plane in planes]
    return np.concatenate(padded).view(np.int64)


WORDS_PER_BIT = -(-MINIMA // 64)


def estimated_similarity(left: str, right: str) -> str:
    """SQL for the Jaccard estimate of two packed signatures.

    Unequal minima agree in their low bits by chance with a probability of 1 / 2^b, which is
    taken out again.
    """
    differing = " + ".join(
        "bit_count(" + " | ".join(f"({left}[{w + bit * WORDS_PER_BIT}] ^ {right}[{w + bit * WORDS_PER_BIT}])"
                                  for bit in range(LOW_BITS)) + ")" for w in range(WORDS_PER_BIT))
    chance = 1 / 2 ** LOW_BITS
    return f"(1 - ({differing}) / {MINIMA}D - {chance}D) / {1 - chance}D"


def sketches(documents: DataFrame, id_column: str, text_column: str, percent: int,
             shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: size and fingerprint of its shingle set, band keys, packed bits."""
    shape = banding(percent)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, first, second, bands, bits = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingle_set(hashes.of(lower_words(text)), shingle_words)
                sizes.append(len(found))
                first.append(int(found.sum().view(np.int64)) if len(found) else 0)
                second.append(int(mixed(found).sum().view(np.int64)) if len(found) else 0)
                least = minima(found) if len(found) else None
                bands.append(None if least is None else band_keys(least, *shape))
                bits.append(None if least is None else packed_bits(least))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(bands, longs), pa.array(bits, longs)],
                names=["id", "n", "set_a", "set_b", "bands", "bits"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sketched, f"id {kind}, n long, set_a long, set_b long, "
                                     "bands array<long>, bits array<long>")


def full_sets(documents: DataFrame, wanted: DataFrame, id_column: str, text_column: str,
              shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The whole shingle set, as packed 64-bit hashes, of each wanted document.

    Only texts that may be wanted are shuffled, and copies are dropped before that.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = (flag_keys(texts, ["id"], wanted, ["id"]).where("may_match").select("id", "text")
            .dropDuplicates(["id"]).join(wanted, "id", "left_semi"))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of(lower_words(text)), shingle_words).tobytes()
                    for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())],
                                             names=["id", "members"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(gathered, f"id {kind}, members binary")


def _shared(one: np.ndarray, other: np.ndarray) -> int:
    """Number of common members of two sets without repeats."""
    joint = np.concatenate((one, other))
    joint.sort(kind="stable")
    return int((joint[1:] == joint[:-1]).sum())


def _similar(one: bytes, other: bytes, percent: int) -> bool:
    left, right = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    shared = _shared(left, right)
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("right")), "b"))

    @F.pandas_udf("boolean")
    def similar(left, right):
        import pandas as pd
        return pd.Series([_similar(a, b, percent) for a, b in zip(left, right)], dtype=bool)

    return both.where(similar("left", "right")).select("a", "b")


def tile_links(members: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (a, b) between the components of each cluster.

    ``members`` has id, n, bits, members (the full set), cluster and component.  Documents
    outside a cluster's most frequent component meet all those of other components, in tiles of
    about ``TILE`` documents each way, so no task needs a whole cluster.  A cluster is copied only
    as often as those outside documents fill a tile.
    """
    parts = members.groupBy("cluster", "component").agg(F.count("*").alias("rows"))
    mixed_clusters = parts.groupBy("cluster").agg(
        F.max(F.struct("rows", "component"))["component"].alias("main"),
        F.ceil(F.sum("rows") / TILE).alias("tiles"),
        F.ceil((F.sum("rows") - F.max("rows")) / TILE).alias("outside_tiles"),
        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    mixed_members = members.join(mixed_clusters, "cluster")

    def own(tiles: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(tiles))

    def every(tiles: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(tiles) - 1))

    outside = mixed_members.where("component <> main").select(
        "*", own("outside_tiles").alias("tile"), every("tiles").alias("across"))
    # New aliases keep the two sides of the co-group apart.
    everyone = mixed_members.select(
        *(F.col(c).alias(c) for c in mixed_members.columns),
        every("outside_tiles").alias("tile"), own("tiles").alias("across"))
    floor = sift_floor(percent)

    def compare(left, right):
        import pandas as pd
        found = []
        if len(left) and len(right):
            theirs = np.stack(right["bits"].to_numpy())
            sizes, groups = right["n"].to_numpy(), right["component"].to_numpy()
            ids, main = right["id"].to_numpy(), right["main"].to_numpy()
            for row in left.itertuples():
                unlike = np.asarray(row.bits) ^ theirs
                unlike = np.bitwise_or.reduce(unlike.reshape(len(right), LOW_BITS, -1), axis=1)
                alike = 1 - np.bitwise_count(unlike.view(np.uint64)).sum(axis=1) / MINIMA
                chance = 1 / 2 ** LOW_BITS
                fits = (((alike - chance) / (1 - chance) >= floor) & (groups != row.component)
                        & (100 * np.minimum(sizes, row.n) >= percent * np.maximum(sizes, row.n))
                        & ((groups == main) | (ids > row.id)))
                found += [(row.id, ids[at]) for at in np.nonzero(fits)[0]
                          if _similar(row.members, right["members"].iat[at], percent)]
        return pd.DataFrame(found, columns=["a", "b"])

    keys = ["cluster", "tile", "across"]
    kind = members.schema["id"].dataType.simpleString()
    return outside.groupBy(*keys).cogroup(everyone.groupBy(*keys)).applyInPandas(
        compare, f"a {kind}, b {kind}")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = SIMILARITY_PERCENT,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` % similar.

    Returns doc_id, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept``, true for the document that has this id.  Documents without words have no shingles
    and stand alone, as do rows without an id, which are kept.  Repeated rows of one id each get
    that id's result.
    """
    sketch = written(sketches(documents, id_column, text_column, percent, shingle_words), "sketches")
    identity = ["n", "set_a", "set_b"]
    classes = written(
        sketch.where("n > 0 AND id IS NOT NULL").groupBy(*identity).agg(
            F.min("id").alias("id"), F.first("bands").alias("bands"),
            F.first("bits").alias("bits")), "classes")
    sizes_fit = f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
    bits_fit = f"{estimated_similarity('x.bits', 'y.bits')} >= {sift_floor(percent)}D"

    places = classes.select("id", F.explode("bands").alias("bucket"))
    shared = written(places.groupBy("bucket").agg(
        F.min("id").alias("lead"), F.count("*").alias("members")).where("members > 1"), "buckets")
    crowd = written(places.join(shared, "bucket").select("id", "bucket", "lead"), "crowd")
    stars = crowd.where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
    x, y = classes.alias("x"), classes.alias("y")
    near = written(stars.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
                   .where(f"{sizes_fit} AND {bits_fit}").select("a", "b"), "alike")
    clusters = written(components(near).withColumnRenamed("component", "cluster"), "clusters")

    def labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
        return rows.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))

    # Across clusters, members of a bucket that its most frequent cluster does not hold meet all
    # the others.
    spots = written(labelled(crowd.select("id", "bucket"), clusters.withColumnRenamed("cluster", "component")),
                    "spots")
    mixed_buckets = (spots.groupBy("bucket", "component").agg(F.count("*").alias("members"))
                     .groupBy("bucket").agg(
                         F.max(F.struct("members", "component"))["component"].alias("main"),
                         F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    apart = written(spots.join(mixed_buckets, "bucket").join(classes.select("id", "n", "bits"), "id"), "apart")
    outside, everyone = apart.where("component <> main").alias("x"), apart.alias("y")
    missing = written(outside.join(everyone, F.expr(
        "x.bucket = y.bucket AND x.component <> y.component"
        " AND (y.component = y.main OR x.id < y.id)"
        f" AND {sizes_fit} AND {bits_fit}")).select(
            F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "missing")

    # Full sets are needed only of documents in pairs that may be similar.
    ends = [pairs.select(F.col(end).alias("id")) for pairs in (near, missing) for end in ("a", "b")]
    paired = written(ends[0].union(ends[1]).union(ends[2]).union(ends[3]).distinct(), "paired")
    sets = written(full_sets(documents, paired, id_column, text_column, shingle_words), "sets")
    first = written(components(confirmed(near, sets, percent)), "components")
    within = written(tile_links(labelled(
        classes.select("id", "n", "bits").join(clusters, "id").join(sets, "id"), first), percent),
        "within")
    final = components(first.select(F.col("id").alias("a"), F.col("component").alias("b"))
                       .union(within).union(confirmed(missing, sets, percent)))

    groups = classes.join(final, "id", "left").select(
        *(F.col(c).alias(f"_{c}") for c in identity),
        F.coalesce("component", "id").alias("component"))
    same = [sketch[c] == groups[f"_{c}"] for c in identity]
    return (sketch.join(groups, same, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_first_copies(documents: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents, with all their columns, without those that repeat another one closely.

    Of each group exactly one row stays, the one with the smallest id; a row without an id stays
    only if its whole group has none.  An id that stands for several texts is judged for each of
    them.  Rows without words belong to no group and stay.
    """
    text_key = F.xxhash64(text_column)
    groups = near_duplicates(
        documents.select(text_key.alias("text_key"), F.col(text_column).alias("text")),
        "text_key", "text", percent).where("n_shingles > 0").select(
            F.col("doc_id").alias("text_key"), "component_id").distinct()
    placed = written(documents.groupBy(F.col(id_column).alias("id"), text_key.alias("text_key"))
                     .agg(F.count("*").alias("copies")).join(groups, "text_key"), "placed")
    first = placed.groupBy("component_id").agg(F.min(F.struct(
        F.col("id").isNull().alias("nameless"), F.col("id").alias("first_id"),
        F.col("text_key").alias("first_key"))).alias("first")).select("first.*")
    is_first = F.expr("text_key = first_key AND id <=> first_id")
    spare = written(placed.join(first, is_first, "left_anti").select("id", "text_key"), "spare")
    repeated = written(placed.where("copies > 1").join(first, is_first, "left_semi")
                       .select("id", "text_key"), "repeated")

    # Most documents have no copy; they stay where they are and are not shuffled.
    flagged = flag_keys(documents.withColumn("_text_key", text_key), [id_column, "_text_key"],
                        spare.union(repeated), ["id", "text_key"])
    keyed = flagged.where("may_match").drop("may_match")

    def within(rows: DataFrame) -> Column:
        return (keyed["_text_key"] == rows["text_key"]) & keyed[id_column].eqNullSafe(rows["id"])

    single = keyed.join(spare, within(spare), "left_anti").join(
        repeated, within(repeated), "left_anti")
    once = keyed.join(repeated, within(repeated), "left_semi").dropDuplicates(
        [id_column, "_text_key"])
    return flagged.where("NOT may_match").drop("may_match").union(single).union(once).drop("_text_key")
