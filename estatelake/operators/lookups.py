"""Joins of a large frame with tables that hold one row per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
PARTS = 64


def _bytes(table: DataFrame) -> Column:
    texts = F.concat_ws("", *(F.col(c).cast("string") for c in table.columns))
    return F.coalesce(F.sum(F.octet_length(texts) + 16 * len(table.columns)), F.lit(0))


def join_lookups(df: DataFrame, lookups: list[tuple[DataFrame, list[str]]], how: str = "left",
                 broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``df`` with each (table, key columns) without bringing the rows of a hot key to one task.

    One job measures all tables. Those of at most ``broadcast_bytes`` go to every executor,
    so ``df`` stays where it is. For a larger one the rows of each key are dealt over
    ``PARTS`` parts by a hash of their values, and the table is repeated for each part.
    """
    measured = reduce(DataFrame.union, (table.agg(F.lit(i).alias("at"), _bytes(table).alias("bytes"))
                                        for i, (table, _) in enumerate(lookups)))
    sizes = {r["at"]: r["bytes"] for r in measured.collect()}
    for i, (table, on) in enumerate(lookups):
        if sizes[i] <= broadcast_bytes:
            df = df.join(F.broadcast(table), on, how)
        else:
            dealt = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)).cast("int"))
            repeated = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
            df = dealt.join(repeated, [*on, "_part"], how).drop("_part")
    return df
