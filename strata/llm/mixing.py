"""Mixing sources to target weights by capped water-filling.

Each source gets its weight's share of the mix. Where a share would repeat a source
more than ``max_epochs`` times it is clamped there, and what it can't take is spread
over the other sources by weight, until no source is above its cap.

A source with target ``T`` and ``S`` words is then taken ``T / S`` times: every document
the whole part of that, and documents in a seeded random order once more until the
target is met. The document on the boundary is repeated in part. Everything is
DataFrame operations over (key, source, size); texts are read once, for their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored, unused_name

UNIT_PATTERN = r"[^\x20\x09-\x0D]+"
# Buckets of the random order; the documents of a source are only ever sorted within one.
BUCKETS = 4096


def words_in(text: str | Column) -> Column:
    """Number of words between white space; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(UNIT_PATTERN)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights dealt to the sources in turn, in code-point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def water_filled_targets(sources: DataFrame, *, total: Column | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``), one row a source.

    The sources that end at their cap are those with the smallest cap for their
    weight. With sources in that order, source ``i`` is clamped exactly when the level
    (words per unit of weight) that would be left for it and all later ones is
    above its own ``cap / weight``; running sums find this without iterating.
    ``total`` defaults to the size of all sources. A weight of zero takes nothing.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    ratio = F.when(F.col("weight") > 0, F.col("_cap") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    leveled = (
        sources.withColumn("_cap", cap)
        .withColumn("_total", total if total is not None else F.sum("source_size").over(everything).cast("double"))
        .withColumn("_ratio", ratio)
        .withColumn("_level", F.when(F.sum("weight").over(onward) > 0, level))
        # The level of the first source that isn't clamped holds for all after it.
        .withColumn("_water", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(everything))
    )
    share = F.col("weight") * F.coalesce(F.col("_water._level"), F.lit(float("inf")))
    target = F.when(F.col("weight") > 0, F.least("_cap", share)).otherwise(F.lit(0.0))
    return leveled.select("source", "source_size", "weight", target.alias("target"))


def mixed_sizes(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``source``, ``size``, ``source_size``, ``target``
    (its source's), ``copies`` (whole repetitions) and ``taken`` (words, repeats counted).

    The taken words of a source add up to its target, rounded down. A null source is a
    source of its own; an empty or null text has size 0 and is never taken. The same
    rows give the same result on every run and however they are partitioned.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col(key).cast("string"), F.col(source))
    sizes = stored(
        docs.select(
            F.col(key).alias("_id"), F.col(source).alias("source"), words_in(text).alias("size"), shuffled.alias("_at")
        ).withColumn("_bucket", F.pmod("_at", F.lit(BUCKETS)).cast("int")),
        "sizes",
    )
    buckets = sizes.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col("source").alias("_s"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before")
    )
    totals = cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights).withColumnRenamed(
        "source", "_w"
    )
    totals = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .join(totals, F.col("source").eqNullSafe(F.col("_w")))
        .drop("_w")
    )
    targets = water_filled_targets(totals, max_epochs=max_epochs).withColumnsRenamed({"source": "_t"}).drop("weight")
    offsets = buckets.join(targets, F.col("_s").eqNullSafe(F.col("_t")))
    inside = (
        Window.partitionBy("source", "_bucket").orderBy("_at", "_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    # Words that the extra, partial pass over the source still has to give.
    extra = F.floor(F.col("target")) - F.col("_whole") * F.col("source_size")
    return (
        sizes.withColumn("_prior", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_whole", whole)
        .withColumn("_part", F.greatest(F.lit(0), F.least("size", extra - F.col("_before") - F.col("_prior"))))
        .select(
            F.col("_id").alias(key),
            "source",
            "size",
            "source_size",
            "target",
            (F.col("_whole") + (F.col("_part") == F.col("size")).cast("int")).cast("int").alias("copies"),
            (F.col("_whole") * F.col("size") + F.col("_part")).cast("bigint").alias("taken"),
        )
    )


def mixed_documents(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0, **options
) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, texts whole.

    The one document of a source that the mix takes in part is taken whole when at
    least half of it is taken. Documents without words are no part of a mix. Rows with the
    same key, source and size, null keys too, share their repetitions evenly, by lot
    where these don't divide.
    """
    sizes = mixed_sizes(docs, key=key, text=text, source=source, seed=seed, **options).where(F.col("size") > 0)
    copies, copy = unused_name(docs, "_copies"), unused_name(docs, "_copy")
    repeats = sizes.groupBy(F.col(key).alias("_k"), F.col("source").alias("_s"), F.col("size").alias("_n")).agg(
        (F.sum(F.round(F.col("taken") / F.col("size"))) / F.count(F.lit(1))).alias(copies)
    )
    same = docs[key].eqNullSafe(repeats["_k"]) & docs[source].eqNullSafe(repeats["_s"]) & (words_in(docs[text]) == repeats["_n"])
    times = F.floor(F.col(copies) + F.rand(seed)).cast("int")
    repeated = docs.join(repeats, same).withColumn(copies, times).withColumn(copy, F.explode(F.array_repeat(F.lit(1), F.col(copies))))
    return repeated.select(*[docs[c] for c in docs.columns])
