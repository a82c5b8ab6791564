"""Mix sources of documents to target shares of words, by entropy balancing.

Every source gets a target number of words. The rates at which its documents are taken should then depart from 1, in
relative entropy, no more than the target demands. The dual of that convex problem has one multiplier for each source,
and a document of n words gets the rate exp(multiplier * n), up to the allowed number of copies. Newton steps solve the
duals of all sources at once. Documents of one source and length share a rate, so all of this runs over the number of
documents of each length, a table that grows far slower than the documents do.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loxlake.llm.tables import stored
from loxlake.operators.star import number_in_order

WEIGHTS, SHARE, MOST_COPIES = (3, 1, 2), 1.5, 2
#: Newton steps at most, and the relative distance to the target at which they end. Rounding evens out what remains.
STEPS, NEAR = 50, 1e-6
#: Documents of one source and length are ranked in so many parts, however many they are.
PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def _weighted(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add each source's ``weight``: the given ones in turn, in the order of names, a null name last."""
    names = sources.where("source <> ''")
    rank = number_in_order(names, ["source"], "rank").unionByName(
        sources.where("source = ''").withColumn("rank", names.select(F.count("*")).scalar()))
    turn = F.array(*map(F.lit, weights))
    return rank.withColumn("weight", F.get(turn, (F.col("rank") % len(weights)).cast("int"))).drop("rank")


def _with_targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Add ``target``: by weight, but at most ``most`` times the source's size; the excess goes to the others."""
    everything, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = Fraction(0), None
    while weights:
        level = (Fraction(share) * everything - most * (full or 0)) / weights
        limited = F.col("source_size") * most <= F.col("weight") * float(level)
        before = full
        full, weights = sources.agg(F.coalesce(F.sum(F.when(limited, F.col("source_size"))), F.lit(0)),
                                    F.sum(F.when(~limited, F.col("weight")))).first()
        if full == before:
            break
    return sources.withColumn("target", F.least(F.col("source_size") * float(most), F.col("weight") * float(level)))


def _exact_sum(x: Column) -> Column:
    """A sum that is the same in whatever order the rows come."""
    return F.sum(x.cast("decimal(38,6)")).cast("double")


def _tilted(lengths: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Add each source's dual multiplier ``tilt``, with which its rates give its target.

    The unknown is the logarithm of the multiplier's size, and the distance to the target is taken in log-odds between
    the sizes that a tilt of zero and an endless one give: nearly a straight line, so that a few steps suffice. A step
    that leaves the range known to hold the solution is replaced by that range's middle.
    """
    size, target, tilt = F.col("source_size"), F.col("target"), F.col("tilt")
    rises = target > size
    end = F.when(rises, size * float(most)).otherwise(0.0)
    settled = (size == 0) | (target == size) | (target >= size * float(most)) | (target <= 0)
    squares = lengths.groupBy("source").agg(_exact_sum(F.col("n") * F.col("size").cast("double") * F.col("size")).alias("squares"))
    now = sources.join(squares, "source").select(
        "source", "source_size", "target", F.log(F.try_divide(F.abs(F.log(F.try_divide(target, size))) * size, F.col("squares"))).alias("power"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), settled.alias("done"))
    sign, power = F.when(rises, 1.0).otherwise(-1.0), F.col("power")
    for _ in range(STEPS):
        now = stored(now, "mixing-multipliers")
        if not now.where("not done").limit(1).count():
            break
        steps = now.withColumn("tilt", sign * F.exp(power))
        rate = F.exp(tilt * F.col("size"))
        words = F.col("n") * F.col("size").cast("double") * F.least(rate, F.lit(float(most)))
        change = F.when(rate < most, F.col("n") * F.col("size").cast("double") * F.col("size") * rate * tilt).otherwise(0.0)
        reached = (lengths.join(steps.where("not done").select("source", "tilt"), "source").groupBy("source")
                   .agg(_exact_sum(words).alias("words"), _exact_sum(change).alias("change")))
        found = F.col("words")
        odds = F.log(F.try_divide(target - size, end - target)) - F.log(F.try_divide(found - size, end - found))
        slope = F.col("change") * (F.try_divide(F.lit(1.0), found - size) + F.try_divide(F.lit(1.0), end - found))
        beyond = (found - target) * sign > 0
        low, high = F.when(beyond, F.col("low")).otherwise(power), F.when(beyond, power).otherwise(F.col("high"))
        newton = power + F.try_divide(odds, slope)
        middle = (F.when(low == float("-inf"), high - 2).when(high == float("inf"), low + 2).otherwise((low + high) / 2))
        near = F.abs(found - target) <= F.greatest(target * NEAR, F.lit(0.5))
        moved = now.where("not done").join(reached, "source").select(
            "source", "source_size", "target",
            F.when(near, power).when((newton > low) & (newton < high), newton).otherwise(middle).alias("power"),
            low.alias("low"), high.alias("high"), near.alias("done"))
        now = now.where("done").unionByName(moved)
    full = (size > 0) & (target >= size * float(most))
    return now.select("source", "source_size", "target",
                      F.when(full, float("inf")).when((size == 0) | (target == size), 0.0).when(target <= 0, float("-inf"))
                      .otherwise(sign * F.exp(power)).alias("tilt"))


def _rounded(lengths: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Add ``copies``: how many copies the documents of each source and length get together.

    Whole copies come first. What is left of the target goes to lengths drawn in proportion to their fractions, as
    many as bring the source nearest to its target. The last difference is closed by single copies of fitting length.
    """
    source = Window.partitionBy("source")
    size, n = F.col("size"), F.col("n")
    rate = F.when(size == 0, 1.0).otherwise(F.least(F.exp(F.col("tilt") * size), F.lit(float(most))))
    fraction = F.col("expected") - F.col("copies")
    rows = (lengths.join(sources, "source").withColumn("expected", n * rate)
            .withColumn("copies", F.floor("expected"))
            .withColumn("left", F.col("target") - F.sum(F.col("copies") * size).over(source)))
    draw = F.try_divide(F.pmod(F.xxhash64("source", "size"), F.lit(1 << 52)) + 1, fraction)  # null without a fraction
    drawn = source.orderBy(draw.asc_nulls_last(), "size")
    taken = draw.isNotNull() & (F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, 0)) - size / 2 <= F.col("left"))
    rows = rows.withColumn("more", F.when(taken, 1).otherwise(0))
    for _ in range(3):
        rows = (rows.withColumn("left", F.col("left") - F.sum(F.col("more") * size).over(source))
                .withColumn("copies", F.col("copies") + F.col("more")))
        gap = F.abs("left")
        fits = (size < 2 * gap) & F.when(F.col("left") > 0, F.col("copies") < n * most).otherwise(F.col("copies") > 0)
        best = F.min(F.when(fits, F.struct(F.abs(size - gap), size))).over(source)
        rows = rows.withColumn("best", best).withColumn("more", F.when(F.col("best.size") == size, F.signum("left").cast("int")).otherwise(0))
    return rows.select("source", "size", "n", "source_size", "target", (F.col("copies") + F.col("more")).alias("copies"))


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """How many ``copies`` of each document a mix of the sources takes.

    The mix has ``share`` times as many words as the documents. Sources, in the order of their names, null last, get
    the ``weights`` in turn, but none more than ``most`` times its own words; others share the rest. No document is
    taken more than ``most`` times. Returns ``doc_id``, ``source``, ``size`` (words; runs of anything but ASCII white
    space), ``source_size``, ``target``, ``copies`` and ``taken`` (words). Null and empty texts have no words and are
    taken once. Repeated rows and null ids are documents like others. The result depends on the rows alone, not on
    their order.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("name"), F.col(text_col).alias("text"))
    name = F.coalesce(F.concat(F.lit("="), "name"), F.lit(""))  # never null, so that null names match in joins
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    chance = F.xxhash64("doc_id")
    rows = stored(rows.select("doc_id", name.alias("source"), size.alias("size"), F.pmod(chance, F.lit(PARTS)).alias("part")), "mixing-sizes")
    parts = stored(rows.groupBy("source", "size", "part").agg(F.count("*").alias("members")), "mixing-lengths")
    lengths = parts.groupBy("source", "size").agg(F.sum("members").alias("n"))
    sources = stored(_weighted(lengths.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights), "mixing-sources")
    plan = _rounded(lengths, _tilted(lengths, _with_targets(sources, share, most), most), most)

    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("source", "size", "part", F.coalesce(F.sum("members").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(chance, "doc_id"))
    ranked = rows.withColumn("place", place).join(before.join(plan, ["source", "size"]), ["source", "size", "part"])
    each, rest = F.floor(F.col("copies") / F.col("n")), F.col("copies") % F.col("n")
    copies = (each + F.when(F.col("before") + F.col("place") <= rest, 1).otherwise(0)).cast("long")
    return ranked.select("doc_id", F.when(F.col("source") != "", F.expr("substring(source, 2)")).alias("source"), "size", "source_size",
                         "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
