"""Exact quantiles with linear interpolation, computed without gathering a group.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a hot group (or a global quantile) lands in a single task. Here the
values are first collapsed to (group, value, count) with map-side combining,
then range-partitioned on (group, value) so that every task sees a bounded,
contiguous slice. Cumulative counts inside each slice plus the offsets of the
slices before it give every value's rank; the order statistics around
``q * (n - 1)`` are then picked by an ordinary partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.session import shared_dir


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], keys: list[str] | None = None,
                    slices: int | None = None) -> DataFrame:
    """Per group of ``keys`` (or globally): ``n`` non-NULL values and one column per
    name in ``probs`` holding the quantile at position ``q * (n - 1)`` of the
    ascending values, linearly interpolated (as numpy's default and DuckDB's
    ``quantile_cont``). Groups without values do not appear."""
    keys = keys or []
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value).cast("double")
    counts = (df.where(v.isNotNull()).groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    # Slice ids come from the physical range partitioning, so they are materialised
    # once (reliable checkpoint in the shared folder) before two branches read them.
    ranged = counts.repartitionByRange(slices, *keys, "_v").withColumn("_s", F.spark_partition_id())
    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    inside = Window.partitionBy("_s", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_cum_in", F.sum("_c").over(inside))
    slice_totals = ranged.groupBy("_s", *keys).agg(F.sum("_c").alias("_t"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = by_group.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        "_s", *keys,
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(by_group).alias("_n"),
    )
    joined = ranked.join(offsets, on=["_s", *keys], how="inner") if keys else ranked.join(offsets, on="_s")
    cum = F.col("_off") + F.col("_cum_in")
    aggs = [F.first("_n").alias("n")]
    for name, q in probs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(cum > lo, F.col("_v"))).alias(f"_{name}_lo"),
            F.min(F.when(cum > hi, F.col("_v"))).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_f"),
        ]
    grouped = joined.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col("n").cast("bigint").alias("n")]
    for name in probs:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((lo + f * (hi - lo)).alias(name))
    return grouped.select(*out)
