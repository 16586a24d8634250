"""Deterministic deduplication: one survivor row per key.

``dropDuplicates`` keeps an arbitrary row, so a reloaded document could
change which copy's lineage or attributes a silver table shows from run
to run. Here the survivor is fixed by an explicit ordering. The plan is a
single shuffle on the key; Spark adds a per-partition group limit before
the exchange, so a key repeated many times (a game loaded in every run)
is cut down map-side instead of arriving whole at one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_RANK = "__survivor_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    Null key values form one group, as in ``GROUP BY``.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_load_order(*tiebreaks: Column) -> list[Column]:
    """Latest load first, then the greatest source file, then ``tiebreaks``."""
    return [F.col("ingestion_timestamp").desc(), F.col("source_file").desc(), *tiebreaks]
