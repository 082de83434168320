"""Mixes sources to target weights by Pareto order sampling.

A source's target over its size is the number of copies it gives of an average word.  The whole part
of that number is certain for every document.  For the rest, each document has its own chance, higher
for short ones, so that a mix holds more documents for its words; the chances of a source add up to
the words it still misses.  Documents are ranked by random odds over inclusion odds, and each source
takes its documents in that order until those words are reached.  The random odds come from the document's id and the seed, so reruns and
recomputed tasks agree.

The cut in the order is found without sorting a source: words are summed over equal slices of
the rank, then again within the slice that holds the cut, so a source with a third of all rows
costs a partial aggregate like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_COPIES = 3.0
WEIGHTS = (1.0, 2.0, 3.0)
SLICES = 4096
# Documents of so many words lie halfway between the shortest and the longest in their chance.
MIDDLE_WORDS = 300
SPACE_WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source (``source, source_size``).

    Sources in code-point order, null last, take the weights in turn and share the total of
    all sizes.  A target stops at ``most_copies`` times its source's size; the excess is shared
    again by weight.  In order of size per weight, the sources that stop form a prefix, so the
    final share is found in one pass over the (few) sources.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    room = F.lit(most_copies) * F.col("source_size")
    tight = Window.orderBy(room / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = tight.rowsBetween(Window.unboundedPreceding, -1), tight.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    shared = (
        weighted.withColumn("total", F.sum("source_size").over(whole))
        .withColumn("left", F.col("total") - F.coalesce(F.sum(room).over(before), F.lit(0.0)))
        .withColumn("share", F.col("left") / F.sum("weight").over(onward))
        .withColumn("free", F.col("share") * F.col("weight") <= room)
        .withColumn("final", F.min(F.when(F.col("free"), F.struct(room / F.col("weight"), "share"))).over(whole)["share"])
    )
    target = F.least(room, F.coalesce(F.col("final") * F.col("weight"), room))
    return shared.select(*sources.columns, target.cast("double").alias("target"))


def _odds(seed: int) -> Column:
    """Random odds u / (1 - u) of a document, from its id, its text's hash and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 12)
    u = (bits.cast("double") + 0.5) / F.lit(float(1 << 52))
    return u / (1 - u)


def length_rank(size: Column) -> Column:
    """Where a length lies between none (0) and endless (1)."""
    return size / (size + MIDDLE_WORDS)


def inclusion_chance(share: Column, size: Column, mean_rank: Column) -> Column:
    """Chance of a document of ``size`` words in a source that draws the given share of its words.

    ``mean_rank`` is the source's mean length rank over its words.  Deviations from it cancel out over
    the source, so the words expected are exactly the share, and the chance stays within 0 and 1."""
    return share + share * (1 - share) * (mean_rank - length_rank(size))


def _cut(rows: DataFrame, missing: DataFrame, low: Column, width: Column) -> DataFrame:
    """Per source, the slice of the rank in which the missing words run out.

    ``missing`` holds ``key, need, low, width``; the result replaces ``need`` by what is still
    missing at the start of that slice.
    """
    number = F.least(F.floor((F.col("rank") - low) / width * SLICES), F.lit(SLICES - 1))
    sums = (
        rows.join(F.broadcast(missing), "key")
        .where((F.col("rank") >= low) & (F.col("rank") < low + width))
        .groupBy("key", "need", "low", "width", number.alias("slice"))
        .agg(F.sum("size").alias("words"))
    )
    upto = F.sum("words").over(Window.partitionBy("key").orderBy("slice"))
    return (
        sums.withColumn("upto", upto)
        .where(F.col("upto") >= F.col("need"))
        .groupBy("key")
        .agg(F.min_by(F.struct((F.col("need") - F.col("upto") + F.col("words")).alias("need"),
                               (low + width * F.col("slice") / SLICES).alias("low"), (width / SLICES).alias("width")), "slice").alias("at"))
        .select("key", "at.need", "at.low", "at.width")
    )


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: float = MOST_COPIES, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id, source, text_hash, size, source_size, target, copies``.

    A null text has size 0 and is copied like any other of its source.  Documents without
    words cannot bring a source nearer to its target; a source that has no words gets none.
    Number of sources, not of documents, bounds what is broadcast and ordered in one task.
    """
    sized = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(SPACE_WORDS)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))).checkpoint()
    words = F.sum("size")
    mean_rank = F.coalesce(F.try_divide(F.sum(F.col("size") * length_rank(F.col("size"))), words), F.lit(0.0))
    totals = sized.groupBy("source").agg(words.alias("source_size"), mean_rank.alias("mean_rank"))
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        source_targets(totals, weights, most_copies)
        .withColumn("certain", F.floor(rate + 1e-12))
        .withColumn("share", F.greatest(rate - F.col("certain"), F.lit(0.0)))
        .select(key.alias("key"), "source_size", "target", "certain", "share", "mean_rank")
        .checkpoint()
    )
    # Odds over odds lies between 0 and infinity; x / (1 + x) keeps the order within 0 and 1.
    chance = inclusion_chance(F.col("share"), F.col("size"), F.col("mean_rank"))
    ratio = _odds(seed) / (chance / (1 - chance))
    ranked = sized.join(F.broadcast(targets), "key").withColumn("rank", F.when(F.col("share") > 0, ratio / (1 + ratio)))
    need = targets.where("share > 0").select(
        "key", (F.col("target") - F.col("certain") * F.col("source_size")).alias("need"), F.lit(0.0).alias("low"), F.lit(1.0).alias("width")
    )
    low, width = F.col("low"), F.col("width")
    for _ in range(2):
        need = _cut(ranked, need, low, width).checkpoint()
    # Within the last slice (one in SLICES squared of a source) documents are taken in order
    # while they fit.
    last = ranked.join(F.broadcast(need), "key").where((F.col("rank") >= low) & (F.col("rank") < low + width))
    order = Window.partitionBy("key").orderBy("rank", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    fitting = last.withColumn("upto", F.sum("size").over(order)).where(F.col("upto") <= F.col("need"))
    edges = fitting.groupBy("key").agg(F.max("rank").alias("edge"), F.max("upto").alias("got"))
    cuts = need.join(edges, "key", "left").select(
        "key", "low", F.coalesce("edge", F.lit(-1.0)).alias("edge"), (F.col("need") - F.coalesce("got", F.lit(0))).alias("gap")
    )
    drawn = ranked.join(F.broadcast(cuts), "key", "left").withColumn(
        "drawn", F.coalesce((F.col("rank") < F.col("low")) | (F.col("rank") <= F.col("edge")), F.lit(False))
    )
    # The first document that did not fit may be long; the one nearest to the gap fills it.
    near = F.struct(F.abs(F.col("size") - F.col("gap")), F.col("rank"), F.col("doc_id"), F.col("text_hash"))
    filler = (
        drawn.where(~F.col("drawn") & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))
        .groupBy("key").agg(F.min_by(F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")), near).alias("filler"))
    )
    fills = F.col("doc_id").eqNullSafe(F.col("filler.id")) & F.col("text_hash").eqNullSafe(F.col("filler.hash")) & F.col("filler").isNotNull()
    extra = (F.col("drawn") | fills).cast("int")
    return drawn.join(F.broadcast(filler), "key", "left").select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", (F.col("certain") + extra).cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: float = MOST_COPIES, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with its columns."""
    plan = plan_mix(docs, weights, most_copies, seed).where("copies > 0").select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("source").alias("_source"), F.col("copies").alias("_copies")
    ).distinct()
    same = docs["doc_id"].eqNullSafe(plan["_doc"]) & docs["source"].eqNullSafe(plan["_source"]) & (F.xxhash64(docs["text"]) == plan["_hash"])
    joined = docs.join(plan, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return joined.select(*[joined[c] for c in docs.columns])
