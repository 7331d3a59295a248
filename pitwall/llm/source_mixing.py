"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the natural mix, 0 makes all sources equal.  Bisection
finds the most even mix that still meets a limit: no source is read more than
``max_repeats`` times for each time the least repeated one is read, or the
entropy of the weights does not exceed ``max_entropy`` (in nats).

The mix is realised as blocks of equal token budgets.  Every document is placed
at least once, and smaller sources go round again until their tokens match
their weight.  A source's documents stand in pseudo-random order and fill the
blocks evenly by tokens, so each block holds the sources in their weights, in a
pseudo-random order of its own.  Places are exact to one of ``SLICES`` parts of
a source.

Everything is DataFrame operations.  Rows meet only their source's line of
totals, so a source with most of the rows is never gathered in one task.

Odd input: a null source is a source of its own; a null or empty text counts as
one token; repeated rows are placed together; an empty table gives an empty
mix.  Other columns are kept, and a column named like an added one is replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import run_folder

ADDED = ["weight", "copy", "block", "slot"]
SLICES = 256


def token_count(text: Column) -> Column:
    """White-space separated tokens, at least one."""
    return F.coalesce(F.size(F.split(F.trim(text), r"\s+")), F.lit(1)).cast("long")


def temperature(shares: DataFrame, max_repeats: float | None = 2.0, max_entropy: float | None = None,
                rounds: int = 24) -> float:
    """The lowest exponent of the shares (column ``share``) whose mix meets the limits, or 1 if none does."""

    def fits(exponent: float) -> bool:
        power, share = F.pow("share", F.lit(exponent)), F.col("share")
        total, logs, least, most = shares.agg(F.sum(power), F.sum(power * F.log(power)), F.min(power / share),
                                              F.max(power / share)).first()
        if total is None:
            return True
        entropy = math.log(total) - logs / total
        return ((max_repeats is None or most <= max_repeats * least)
                and (max_entropy is None or entropy <= max_entropy))

    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(rounds):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mix_sources(docs: DataFrame, scratch: str, max_repeats: float | None = 2.0, max_entropy: float | None = None,
                block_tokens: int = 1 << 20, seed: int = 7) -> DataFrame:
    """The documents as a mixed sequence, one row for each copy of a document.

    Adds the weight of the source, the number of the copy from 0, its block, and
    the slot that orders it within the block.  ``scratch`` is a new folder for
    the totals of the sources.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    part = F.pmod(draw, F.lit(SLICES)).cast("int")
    (docs.groupBy("source", part.alias("slice")).agg(F.sum(token_count(F.col("text"))).alias("held"))
     .write.parquet(f"{scratch}/slices"))
    slices = spark.read.parquet(f"{scratch}/slices")

    total = slices.agg(F.sum("held")).first()[0] or 1
    shares = slices.groupBy("source").agg((F.sum("held") / F.lit(total)).alias("share"))
    shares.write.parquet(f"{scratch}/shares")
    shares = spark.read.parquet(f"{scratch}/shares")
    power = F.pow("share", F.lit(temperature(shares, max_repeats, max_entropy)))
    powers, least = shares.agg(F.sum(power), F.min(power / F.col("share"))).first()
    repeats = power / F.col("share") / F.lit(least or 1.0)
    blocks = max(1, math.ceil(total * (powers or 1.0) / (least or 1.0) / block_tokens))

    # Per source, the share of its tokens that stands before each slice, and that the slice holds.
    before = F.sum("held").over(Window.partitionBy("source").orderBy("slice")) - F.col("held")
    of_source = F.sum("held").over(Window.partitionBy("source"))
    places = (slices.select("source", "slice", (before / of_source).alias("before"), (F.col("held") / of_source).alias("held"))
              .groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("slice", F.struct("before", "held")))).alias("places")))
    lines = (shares.withColumn("weight", power / F.lit(powers or 1.0)).withColumn("repeats", repeats).alias("s")
             .join(places.alias("p"), F.expr("s.source <=> p.source"))
             .select(F.col("s.source").alias("of"), "weight", "repeats", "places"))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in ADDED]).alias("doc"),
                       draw.alias("draw"), part.alias("slice"))
    place = F.col("places")[F.col("slice")]
    inside = F.pmod(F.shiftright("draw", 8), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (rows.join(lines, F.col("doc.source").eqNullSafe(F.col("of")))
            .withColumn("at", place["before"] + inside * place["held"])
            # A source read 1.4 times has one whole copy and the first 0.4 of another.
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("repeats") - F.col("at")).cast("int") - 1))))
            .withColumn("block", F.least(F.lit(blocks - 1), F.floor((F.col("copy") + F.col("at")) / F.col("repeats") * blocks)).cast("long"))
            .select("doc.*", "weight", "copy", "block", F.xxhash64("draw", "copy", "block").alias("slot")))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document of the corpus in a mix that reads no source more than twice as often as another."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs, run_folder(spark, "source_mixing")).select("doc_id", "source", *ADDED)
