"""Per-group medians that stay exact without gathering a group in one task.

A hospital may send a third of all readings, so sorting each group's values
in one task does not scale. ``exact_median`` instead:

1. sketches each group with ``percentile_approx`` (bounded memory, merged
   map-side) to get a narrow value band around the middle rank;
2. counts, in one grouped pass, the values below the band, above it, and
   each distinct value inside it;
3. checks per group that the middle ranks really fall inside the band (the
   sketch guarantees it; groups where it would not hold are recounted in
   full), and walks the cumulative counts of the band values only.

The small per-group frames are cached and counted on the way, so the large
input is scanned twice for the medians, never sorted per group.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loxlake.operators.joins import join_null_safe

_TAG_BELOW, _TAG_BAND, _TAG_ABOVE = -1, 0, 1


def group_value_sketch(df: DataFrame, keys: list[str], value: str, probabilities: list[float],
                       accuracy: int = 10000) -> DataFrame:
    """Count and approximate quantiles per group (values returned are real readings)."""
    v = F.col(value)
    return (df.filter(v.isNotNull()).groupBy(*keys)
            .agg(F.count(v).alias("_n"), F.percentile_approx(v, probabilities, accuracy).alias("_q")))


def _pick(cum: Column, below: Column, rank: Column, v: Column) -> Column:
    """Value whose cumulative count first reaches ``rank`` (counted after ``below``)."""
    return F.min(F.when(below + cum >= rank, v))


def exact_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts)."""
    margin = 3.0 / accuracy
    sketch = group_value_sketch(df, keys, value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)],
                                accuracy)
    stats = sketch.select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"),
                          F.floor((F.col("_n") + 1) / 2).alias("_k1"),
                          (F.floor(F.col("_n") / 2) + 1).alias("_k2"))
    v = F.col(value)
    tagged = join_null_safe(df.filter(v.isNotNull()).select(*keys, value), stats, keys)
    tag = (F.when(v < F.col("_lo"), _TAG_BELOW).when(v > F.col("_hi"), _TAG_ABOVE)
           .otherwise(_TAG_BAND))
    counted = (tagged.groupBy(*keys, "_k1", "_k2", tag.alias("_tag"),
                              F.when(tag == _TAG_BAND, v).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    per_group = Window.partitionBy(*keys)
    below = F.sum(F.when(F.col("_tag") == _TAG_BELOW, F.col("_c")).otherwise(0)).over(per_group)
    band = F.sum(F.when(F.col("_tag") == _TAG_BAND, F.col("_c")).otherwise(0)).over(per_group)
    checked = counted.withColumns({"_below": below, "_band": band}).persist(StorageLevel.MEMORY_AND_DISK)
    valid = (F.col("_below") < F.col("_k1")) & (F.col("_below") + F.col("_band") >= F.col("_k2"))
    values = checked.filter(valid & (F.col("_tag") == _TAG_BAND)) \
        .select(*keys, "_k1", "_k2", "_below", "_v", "_c")
    # Groups whose middle ranks fall outside the sketch band are recounted in
    # full; the sketch's error bound makes this empty, so it is only planned
    # when a count finds such a group.
    redo_keys = checked.filter(~valid).select(*keys, "_k1", "_k2").distinct()
    if redo_keys.count() > 0:
        redo = (join_null_safe(df.filter(v.isNotNull()).select(*keys, value), redo_keys, keys)
                .groupBy(*keys, "_k1", "_k2", F.col(value).alias("_v"))
                .agg(F.count(F.lit(1)).alias("_c"))
                .withColumn("_below", F.lit(0).cast("bigint"))
                .select(*keys, "_k1", "_k2", "_below", "_v", "_c"))
        values = values.unionByName(redo)
    order = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    walked = values.withColumn("_cum", F.sum("_c").over(order))
    b, cum = F.col("_below"), F.col("_cum")
    picked = walked.groupBy(*keys).agg(_pick(cum, b, F.col("_k1"), F.col("_v")).alias("_m1"),
                                       _pick(cum, b, F.col("_k2"), F.col("_v")).alias("_m2"))
    return picked.select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias("median"))


def approx_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 1000) -> DataFrame:
    """A reading near the middle rank per group (rank error at most 1/accuracy of the count)."""
    return (group_value_sketch(df, keys, value, [0.5], accuracy)
            .select(*keys, F.col("_q")[0].alias("median")))
