"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight.  A
source may be repeated ``max_epochs`` times at most; sources whose share is
larger are clamped there, and what they leave is dealt out again to the rest
by weight, until no share is too large.  A source is then taken in whole
repetitions, plus a seeded random part of its documents for the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.llm.tables import beside, documents, running_total, saved
from rollstream.llm.words import word_count

SEED = 20260301


def cycling_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh sources in code-point order of their names, null last, by a repeating cycle."""
    # One row per source: the window orders names, not documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(w) for w in cycle]), (place % len(cycle)).cast("int"))
    return sources.withColumn("weight", weight.cast("bigint"))


def fill_targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to rows of source, source_size and weight.

    The budget is the sum of all sizes.  Each pass is one aggregate over the
    source table; only the level, a single number, comes to the driver.
    """
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        clamped = F.col("weight") * F.lit(level) >= cap
        total, held, weight = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(clamped, cap)), F.lit(0)),
            F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0)),
        ).first()
        risen = (total - held) / weight if weight else level
        if risen <= level:
            break
        level = risen
    target = F.least(F.col("weight") * F.lit(level), cap.cast("double"))
    return sources.withColumn("target", target)


def plan_mix(
    sized: DataFrame, weigh=cycling_weights, max_epochs: int = 3, seed: int = SEED, order: Column | None = None
) -> DataFrame:
    """Add source_size, target and repeats to rows of doc_id, source and size.

    ``repeats`` is how often the mix takes the row.  Within a source the extra
    repetition goes to the first documents in a seeded order whose sizes fill
    the fraction, so the words taken miss the target by half a document at
    most.  ``order`` is a hash of the row that replaces the order made from
    ``seed``, the id and the size.  Null is a source of its own; rows of size 0 count nothing towards
    the target.
    """
    sources = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    targets = saved(fill_targets(saved(weigh(sources), "mix-weights"), max_epochs), "mix-targets")
    # Names become non-null keys, so that null joins and groups like a name.
    named = [F.coalesce("source", F.lit("")).alias("__name"), F.col("source").isNull().alias("__unnamed")]
    order = F.xxhash64(F.lit(seed), "doc_id", "size") if order is None else order
    placed = running_total(sized.select("*", *named), ["__name", "__unnamed"], order, ["doc_id"], F.col("size"), "__before")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    part = (epochs - F.floor(epochs)) * F.col("source_size")
    extra = (F.col("__before") + F.col("size") / 2 < part).cast("int")
    return (
        placed.join(targets.select(*named, "source_size", "target"), ["__name", "__unnamed"])
        .withColumn("repeats", (F.floor(epochs) + extra).cast("int"))
        .select(*sized.columns, "source_size", "target", "repeats")
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document.

    Returns doc_id, size (words of the text, 0 for null), source_size, target
    (both of the document's source) and taken (words taken, repeats counted).
    """
    docs = documents(spark, base_dir)
    mix = plan_mix(saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def repeated_documents(docs: DataFrame, max_epochs: int = 3, seed: int = SEED) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as planned, or not at all.

    The mix is planned without the texts.  Within a source the rows with an
    extra repetition are the first ones in the seeded order, so it is enough to
    know the last of them, and no text is shuffled.  Rows with equal ids and
    texts are repeated equally often.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place"))
    mix = plan_mix(saved(sized, "mix-sizes"), max_epochs=max_epochs, order=F.col("place"))
    # ``running_total`` puts hashes in order as unsigned numbers.
    spot = lambda place: F.struct((place < 0).alias("high"), place.alias("place"), F.col("doc_id").alias("doc_id"))
    last = F.max(F.struct(F.col("repeats"), spot(F.col("place")).alias("spot")))
    sources = saved(mix.groupBy("source").agg(F.min("repeats").alias("__least"), last.alias("__last")), "mix-repeats")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"), F.col("source").alias("__source"), spot(place).alias("__spot")
    )
    planned = rows.join(beside(sources), F.col("__source").eqNullSafe(F.col("source")))
    repeats = F.when(F.col("__spot") <= F.col("__last.spot"), F.col("__last.repeats")).otherwise(F.col("__least"))
    taken = planned.select("__row", repeats.alias("__repeats")).filter("__repeats > 0")
    return taken.select("__row", F.explode(F.sequence(F.lit(1), "__repeats"))).select("__row.*")
