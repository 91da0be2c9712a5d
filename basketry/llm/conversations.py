"""Logged chat conversations: drop snapshots that a longer log continues, and render the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.ordered import in_chunks
from basketry.sources.scratch import stored


def chat_markup(role: Column, text: Column) -> Column:
    """A turn between markers, as chat templates have it."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and a hash of all turns up to it.

    Returns conv_id, place (from 1), role, text, p1 and p2.  The hash of a prefix
    combines by exclusive or the 64-bit hashes of (place, role, text) of its
    turns, under two seeds, so each turn updates the one before, and the
    prefixes of one long conversation can be worked out in several tasks.  Turns
    with one number go by a hash of role and text, so that no texts are sampled to sort them.
    """
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    known = known.where("conv_id is not null").distinct().withColumn("text_hash", F.xxhash64("role", "text"))
    chunks = in_chunks(known, "conv_id", ["turn", "text_hash"], "turns")
    order = Window.partitionBy("conv_id", "chunk").orderBy("turn", "text_hash", "role", "text")
    rows = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = chunks.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"))
    offsets = stored(sizes.select("conv_id", "chunk", F.coalesce(F.sum("n").over(rows), F.lit(0)).alias("offset")), "turn-offsets")
    placed = chunks.withColumn("row", F.row_number().over(order)).join(offsets, ["conv_id", "chunk"]).withColumn("place", F.col("row") + F.col("offset"))
    hashed = stored(placed.select("conv_id", "chunk", "place", "role", "text", *[F.xxhash64(F.lit(s), "place", "role", "text").alias(f"h{s}") for s in (1, 2)]), "turn-hashes")
    until = Window.partitionBy("conv_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    totals = hashed.groupBy("conv_id", "chunk").agg(*[F.bit_xor(f"h{s}").alias(f"t{s}") for s in (1, 2)])
    before = stored(totals.select("conv_id", "chunk", *[F.coalesce(F.bit_xor(f"t{s}").over(rows), F.lit(0)).alias(f"b{s}") for s in (1, 2)]), "turn-sums")
    rolled = hashed.select("*", *[F.bit_xor(f"h{s}").over(until).alias(f"r{s}") for s in (1, 2)]).join(before, ["conv_id", "chunk"])
    return rolled.select("conv_id", "place", "role", "text", *[F.col(f"r{s}").bitwiseXOR(F.col(f"b{s}")).alias(f"p{s}") for s in (1, 2)])


def render_conversations(turns: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Keep the conversations that no longer one continues, and render them for training.

    `turns` needs conv_id, turn, role and text; other columns are ignored.  A
    conversation that equals the first turns of another is an earlier snapshot and
    goes; of equal conversations the one with the smallest conv_id stays.
    Turns go by turn, then a hash of role and text; exact repeats of a turn count once;
    null roles and texts count as empty, and turns without conv_id belong to no
    conversation and are left out.

    Returns (conv_id, part, n_turns, text): the rendered turns in parts of up to
    `turns_per_part`, so that no conversation is gathered whole.  Joined in the order of
    part they are the conversation; most have the one part 0.
    """
    prefixes = stored(turn_prefixes(turns), "turn-prefixes")
    key = ["place", "p1", "p2"]
    # Stored, so that Spark can split the joins with it where one conversation has very many turns.
    ends = stored(prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*key), "place").alias("end")).select("conv_id", "end.*"), "conversation-ends")
    whole = ends.groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    # A prefix that isn't the end of its own conversation has a turn after it.
    continued = prefixes.select("conv_id", *key).join(ends.select("conv_id", F.col("place").alias("last")), "conv_id").where("place < last").select(*key).distinct()
    maximal = stored(whole.join(continued, key, "left_anti").select("conv_id"), "maximal-conversations")
    kept = prefixes.join(maximal, "conv_id").withColumn("part", F.floor((F.col("place") - 1) / turns_per_part).cast("long"))
    gathered = kept.groupBy("conv_id", "part").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("place", chat_markup(F.col("role"), F.col("text")).alias("text")))).alias("turns"))
    return gathered.select("conv_id", "part", "n_turns", F.concat_ws("", F.transform("turns", lambda t: t["text"])).alias("text"))
