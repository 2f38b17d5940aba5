"""Mix sources to target weights by Poisson replication, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import stored

# A table of sources is broadcast up to this many rows; a longer one is joined by shuffle.
BROADCAST_SOURCES = 50_000
# Mean repetitions are cut into steps of at most this size, each drawn on its own, so that
# exp(-mean) stays far from zero. The sum of Poisson draws is a Poisson draw.
STEP = 8.0


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5, epochs: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that each source's expected share of text meets its weight.

    ``weights`` has source and weight (positive; a repeated source keeps the sum). Without it a
    source weighs its size in characters to the power ``temperature``. The mix is expected to
    hold ``epochs`` times the characters of ``docs``.

    A document's number of copies is Poisson distributed with its source's target rate as mean:
    a hash of seed, doc_id and text is the uniform draw whose inverse is taken, so a rerun gives
    the same mix. Returns the columns of ``docs`` and copy (0, 1, ...), dealt out and ordered by
    hash across the whole result.

    A null source is a source of its own. Sources without a weight, or with a null one, are left
    out; null and empty texts count as one character. Repeated rows are drawn alike.
    If ``docs`` has a column copy already, the new one takes its place.
    """
    size = F.greatest(F.coalesce(F.char_length("text"), F.lit(0)), F.lit(1)).cast("double")
    sources = docs.groupBy(F.col("source").alias("named")).agg(F.sum(size).alias("size"))
    if weights is None:
        aims = sources.withColumn("weight", F.pow("size", F.lit(float(temperature))))
    else:
        given = weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
        aims = sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("source")
    aims = stored(aims, "source-weights")
    total = aims.agg(F.sum("size").alias("size"), F.sum(F.when(F.col("weight") > 0, F.col("weight"))).alias("weight"),
                     F.count("*").alias("n")).first()
    mean = F.col("weight") / F.lit(total.weight or 1.0) * F.lit(epochs * (total.size or 0.0)) / F.col("size")
    rates = (aims.where("weight > 0").withColumn("steps", F.greatest(F.ceil(mean / STEP), F.lit(1)).cast("int"))
             .withColumn("chances", _chances_up_to(mean / F.col("steps"))).select("named", "steps", "chances"))
    if total.n <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    order = F.xxhash64(F.lit(seed), "doc_id", "text", "copy")
    others = [c for c in docs.columns if c not in ("text", "copy")]
    return (docs.select("doc_id", "text", "source", F.struct(*others).alias("row"))
            .join(rates, F.col("source").eqNullSafe(F.col("named")))
            .withColumn("copies", _draw(seed)).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], "copy")
            .repartition(order).sortWithinPartitions(order))


def _chances_up_to(mean: Column) -> Column:
    """Array of P(X <= k), k = 0, 1, ..., 60, of a Poisson variable; its mean is at most STEP."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(so_far["sums"], F.element_at(so_far["sums"], -1) + p).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, add)["sums"]


def _draw(seed: int) -> Column:
    """Copies of a row: for each step, how many of its chances lie under a uniform draw from its hash."""
    def one(so_far: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), step, "doc_id", "text"), 11).cast("double") * F.lit(2.0 ** -53)
        return so_far + F.size(F.filter("chances", lambda chance: chance < draw))

    return F.aggregate(F.sequence(F.lit(1), F.col("steps")), F.lit(0), one)
