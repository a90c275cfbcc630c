"""Collapse of logged conversation snapshots, and chat formatting of what remains.

Services often log a conversation after every turn.  Each snapshot is then a prefix of the next
one.  Rolling hashes of turn prefixes find these; only the longest form is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turns are numbered and hashed in blocks, so one endless conversation spreads over many tasks.
BLOCK_TURNS = 64
PART_TURNS = 256


def _offsets(blocks: DataFrame, *values: str) -> DataFrame:
    """For each block of a conversation, the sums of ``values`` over the blocks before it."""
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    return blocks.select("conv_id", "block", *(
        F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"before_{v}") for v in values))


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and hashes of all turns up to it.

    A turn's hash covers its place, role and text.  A prefix has the sums of two such hashes, so
    sums of blocks can be added up independently.
    """
    content = F.xxhash64("role", "text")
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", "role", "text").distinct().withColumns({
            "content": content,
            "block": F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS),
                                F.pmod(content, F.lit(1024)) - F.lit(1 << 52))})
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "content")
    sizes = turns.groupBy("conv_id", "block").agg(F.count("*").alias("turns"))
    placed = (turns.withColumn("nth", F.row_number().over(order))
              .join(_offsets(sizes, "turns"), ["conv_id", "block"])
              .withColumn("place", F.col("before_turns") + F.col("nth"))
              .withColumns({"a": F.xxhash64("place", "role", "text").cast("decimal(20,0)"),
                            "b": F.xxhash64("text", "place", "role").cast("decimal(20,0)")}))
    sums = placed.groupBy("conv_id", "block").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    running = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0)
    return (placed.withColumns({"run_a": F.sum("a").over(running), "run_b": F.sum("b").over(running)})
            .join(_offsets(sums, "a", "b"), ["conv_id", "block"])
            .select("conv_id", "place", "role", "text",
                    (F.col("before_a") + F.col("run_a")).cast("decimal(38,0)").alias("hash_a"),
                    (F.col("before_b") + F.col("run_b")).cast("decimal(38,0)").alias("hash_b")))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Ids of conversations that no longer one starts with; of equal ones the smallest id."""
    prefix = ["place", "hash_a", "hash_b"]
    ends = prefixes.groupBy("conv_id").agg(
        F.max(F.struct(*prefix)).alias("end")).select("conv_id", "end.*")
    ending = ends.groupBy(*prefix).agg(F.count("*").alias("ending"), F.min("conv_id").alias("conv_id"))
    through = prefixes.groupBy(*prefix).agg(F.count("*").alias("passing"))
    continued = through.join(ending.select(*prefix, "ending"), prefix).where("passing > ending")
    return ending.join(continued, prefix, "left_anti").select("conv_id")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render the maximal conversations in ChatML, in parts of at most 256 turns.

    ``conversations`` has conv_id, turn, role and text.  Returns conv_id, ``part`` (from 0; the
    parts of a conversation in order make up its chat), ``turns`` and ``chat``.  Turns without a
    number come first.  Repeated rows count once, a null role reads ``unknown`` and a null text
    is empty.  Turns without a conversation id belong to no conversation and are left out.
    """
    prefixes = prefix_hashes(conversations)
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"),
                    F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    lines = F.array_sort(F.collect_list(F.struct("place", "line")))
    return (prefixes.join(maximal_conversations(prefixes), "conv_id").select(
        "conv_id", "place", line.alias("line"),
        F.floor((F.col("place") - 1) / PART_TURNS).cast("int").alias("part"))
        .groupBy("conv_id", "part").agg(
            F.count("*").alias("turns"),
            F.array_join(F.transform(lines, lambda x: x["line"]), "").alias("chat")))
