"""Sets of characters that players often field together, and how boards built on them place."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, functions as F

from boardlake.operators.gold import PLAYER_KEY, count_where, with_placement
from boardlake.session import shared_dir


def character_boards(units: DataFrame, participants: DataFrame) -> DataFrame:
    """(characters, placement) of every board: its distinct character ids in code-point order."""
    named = with_placement(units.filter(F.col("character_id").isNotNull()), participants)
    return named.groupBy(*PLAYER_KEY).agg(
        F.array_sort(F.collect_set("character_id")).alias("characters"), F.first("placement").alias("placement")
    ).select("characters", "placement")


def frequent_sets(boards: DataFrame, min_percent: int, min_size: int) -> DataFrame:
    """Sets (``core``, in code-point order) that at least ``min_percent`` % of the boards hold in full."""
    total = boards.count()
    # The search takes a fraction, which may round up past a whole number of boards: search a little lower, then compare integers.
    search = FPGrowth(itemsCol="characters", minSupport=min_percent / 100 * (1 - 1e-9))
    found = search.fit(boards).freqItemsets
    kept = found.filter((F.size("items") >= min_size) & (F.col("freq") * 100 >= F.lit(total) * min_percent))
    return kept.select(F.array_sort("items").alias("core"))


def unit_core_sets(units: DataFrame, participants: DataFrame, min_percent: int = 2, min_size: int = 3) -> DataFrame:
    """Placement of the boards that hold each frequent set, whatever else they hold.

    Equal boards are counted first, so each composition meets the sets only
    once. It meets those whose first two characters it holds: a join on a
    pair, of which a board has a few dozen.
    """
    shared_dir(units.sparkSession)
    boards = character_boards(units, participants).checkpoint()
    cores = frequent_sets(boards, min_percent, min_size)
    compositions = boards.groupBy("characters").agg(
        F.count(F.lit(1)).alias("boards"), F.count("placement").alias("placed"),
        F.sum("placement").alias("places"), count_where(F.col("placement") <= 4).alias("top4"),
    )
    pairs = compositions.select("*", F.posexplode("characters").alias("at", "first")).select(
        "*", F.explode(F.slice("characters", F.col("at") + 2, F.size("characters"))).alias("second"))
    keyed = cores.select("core", F.col("core")[0].alias("first"), F.col("core")[1].alias("second"))
    held = pairs.join(keyed, ["first", "second"]).filter(F.size(F.array_except("core", "characters")) == 0)
    return held.groupBy("core").agg(
        F.sum("boards").alias("boards"), F.sum("placed").alias("placed"), F.sum("places").alias("places"), F.sum("top4").alias("top4"),
    ).select(
        F.array_join("core", "+").alias("core"), F.size("core").alias("size"), "boards",
        F.when(F.col("placed") > 0, F.col("places") / F.col("placed")).alias("avg_placement"),
        (F.col("top4") / F.col("boards")).alias("top4_rate"),
    )
