"""What each character and item does for placement, given the rest of the board.

Strong pieces keep strong company, so plain means credit a piece with its
neighbours. Here all pieces are fitted together by ridge regression.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from boardlake.operators.models import EVERY_TOKEN

BOARD = ["gameId", "puuid"]


def boards_with_pieces(participants: DataFrame, units: DataFrame, unit_items: DataFrame) -> DataFrame:
    """``placement`` and the distinct ``pieces`` ("unit:<name>", "item:<name>") of every board that has a placement."""
    named = lambda frame, kind, name: frame.filter(F.col(name).isNotNull()).select(*BOARD, F.concat(F.lit(f"{kind}:"), name).alias("piece"))
    pieces = named(units, "unit", "character_id").unionByName(named(unit_items, "item", "item_name")).groupBy(*BOARD).agg(F.collect_set("piece").alias("pieces"))
    boards = participants.filter(F.col("gameId").isNotNull() & F.col("puuid").isNotNull() & F.col("placement").isNotNull())
    return boards.join(pieces, BOARD, "left").select(F.col("placement").cast("double").alias("placement"), F.coalesce("pieces", F.array().cast("array<string>")).alias("pieces"))


def adjusted_placement(boards: DataFrame) -> DataFrame:
    """Per piece: boards, mean placement, and the mean that the fit expects if every board had it and nothing else changed.

    Minimises the squared errors of all boards plus the squared weights.
    ``boards`` is read several times, so it should be checkpointed. Only the
    weights, one per piece of the game, reach the driver.
    """
    means = boards.select("placement", F.explode("pieces").alias("piece")).groupBy("piece").agg(
        F.count(F.lit(1)).alias("boards"), F.avg("placement").alias("avg_placement"))
    total = boards.agg(F.count(F.lit(1)).alias("n"), F.avg("placement").alias("mean"), F.stddev_pop("placement").alias("spread")).first()
    weights: list[tuple[str, float]] = []
    if not means.isEmpty():
        vectors = CountVectorizer(inputCol="pieces", outputCol="features", binary=True, vocabSize=EVERY_TOKEN).fit(boards)
        # Spark divides errors by the number of boards and the penalty by the spread of the labels.
        fit = LinearRegression(labelCol="placement", regParam=total["spread"] / total["n"], standardization=False, tol=1e-12, maxIter=1000)
        weights = list(zip(vectors.vocabulary, fit.fit(vectors.transform(boards)).coefficients.toArray().tolist()))
    fitted = boards.sparkSession.createDataFrame(weights, "piece string, weight double")
    missing = 1 - F.col("boards") / F.lit(total["n"])
    return means.join(fitted, "piece").select(
        F.substring("piece", 1, 4).alias("kind"), F.expr("substring(piece, 6)").alias("name"), "boards", "avg_placement",
        (F.lit(total["mean"]) + F.col("weight") * missing).alias("adjusted_placement"))
