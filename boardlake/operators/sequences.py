"""Per-key ordered scans that stay parallel when one key is huge.

A window partitioned by player alone sends all of a player's games to one
task, and one player may take part in a large share of all games. These
helpers split each key's sequence into buckets (a UTC day of play: a
player can only play a bounded number of games per day), scan inside each
(key, bucket) group, and fix up the bucket boundaries from a small
per-(key, bucket) summary table. Buckets must be monotone in the order:
every row of an earlier bucket sorts before every row of a later one, and
``order`` lists plain ascending columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def running_max(df: DataFrame, key: str, bucket: str, order: Sequence[Column],
                value: Column, out: str, include_current: bool) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the key's rows up to this one.

    With ``include_current`` false the frame ends just before the row; the
    first row of a key then gets null.
    """
    end = Window.currentRow if include_current else -1
    inside = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    scanned = df.withColumn("__inside", F.max(value).over(inside))
    buckets = scanned.groupBy(key, bucket).agg(F.max(value).alias("__bucket_max"))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(key, bucket, F.max("__bucket_max").over(earlier).alias("__carry"))
    joined = scanned.join(carry, [key, bucket], "inner")
    return joined.withColumn(out, F.greatest("__inside", "__carry")).drop("__inside", "__carry")


def previous_value(df: DataFrame, key: str, bucket: str, order: Sequence[Column],
                   value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row under ``order`` (null for the first)."""
    inside = Window.partitionBy(key, bucket).orderBy(*order)
    scanned = df.withColumn("__lag", F.lag(value).over(inside)).withColumn(
        "__first", F.row_number().over(inside) == 1
    )
    sort_key = F.struct(*order)
    buckets = scanned.groupBy(key, bucket).agg(F.max_by(F.col(value), sort_key).alias("__last"))
    earlier = Window.partitionBy(key).orderBy(bucket)
    carry = buckets.select(key, bucket, F.lag("__last").over(earlier).alias("__carry"))
    joined = scanned.join(carry, [key, bucket], "inner")
    return joined.withColumn(
        out, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag"))
    ).drop("__lag", "__first", "__carry")
