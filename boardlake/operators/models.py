"""Learned models over final boards: a top-four classifier and composition clusters.

A board becomes a sparse vector of tokens (each character at its star
level, each item, each trait at its activation tier) plus the player's
level. Vectorising, training and scoring are Spark ML stages, so data
stays partitioned and only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

PLAYER_KEY = ["gameId", "puuid"]


def board_tokens(participants: DataFrame, units: DataFrame, unit_items: DataFrame, traits: DataFrame) -> DataFrame:
    """(gameId, puuid, level, placement, tokens) for every participant."""
    unit_tokens = units.select(
        *PLAYER_KEY, F.concat_ws(":", F.lit("u"), "character_id", F.col("tier").cast("string")).alias("t")
    )
    item_tokens = unit_items.filter(F.col("item_name").isNotNull()).select(
        *PLAYER_KEY, F.concat_ws(":", F.lit("i"), "item_name").alias("t")
    )
    trait_tokens = traits.filter(F.col("name").isNotNull() & (F.col("tier_current") > 0)).select(
        *PLAYER_KEY, F.concat_ws(":", F.lit("t"), "name", F.col("tier_current").cast("string")).alias("t")
    )
    tokens = unit_tokens.unionByName(item_tokens).unionByName(trait_tokens).filter(F.col("t").isNotNull() & F.col("gameId").isNotNull())
    base = participants.select(*PLAYER_KEY, F.struct("level", "placement").alias("player"))
    # One grouping instead of a join: a null puuid is a value here.
    boards = base.unionByName(tokens, allowMissingColumns=True).groupBy(*PLAYER_KEY).agg(
        F.first("player", ignorenulls=True).alias("player"), F.collect_list("t").alias("tokens"))
    return boards.filter(F.col("player").isNotNull()).select(
        *PLAYER_KEY,
        F.coalesce(F.col("player.level"), F.lit(0)).cast("double").alias("level"),
        "player.placement",
        "tokens",
    )


#: No token is left out of a vocabulary for being rare.
EVERY_TOKEN = 2**31 - 1


def held_out(game_id: Column) -> Column:
    """Games kept out of training: gameId divisible by 5."""
    return F.pmod(game_id, F.lit(5)) == 0


def top4_pipeline() -> Pipeline:
    return Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="board", vocabSize=EVERY_TOKEN),
        VectorAssembler(inputCols=["board", "level"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def train_top4_model(boards: DataFrame) -> PipelineModel:
    examples = boards.filter(F.col("placement").isNotNull() & ~held_out(F.col("gameId")))
    labelled = examples.withColumn("label", (F.col("placement") <= 4).cast("double"))
    return top4_pipeline().fit(labelled)


def score_held_out(model: PipelineModel, boards: DataFrame) -> DataFrame:
    examples = boards.filter(F.col("placement").isNotNull() & held_out(F.col("gameId"))).withColumn(
        "label", (F.col("placement") <= 4).cast("double")
    )
    scored = model.transform(examples)
    return scored.select(*PLAYER_KEY, vector_to_array("probability")[1].alias("p_top4"), "label", "rawPrediction")


def held_out_quality(scored: DataFrame) -> dict[str, float]:
    """Area under ROC, mean prediction and share of true labels on held-out games."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    row = scored.agg(F.avg("p_top4").alias("mean_p"), F.avg("label").alias("share")).first()
    return {"auc": auc, "mean_p_top4": row["mean_p"], "label_share": row["share"]}


def comp_clusters(boards: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Cluster boards by the characters they field and describe each cluster.

    Output per cluster: boards, mean placement, top-four rate and the three
    characters most often fielded in it (with their share of boards).
    """
    unit_boards = boards.withColumn(
        "units", F.filter("tokens", lambda t: t.startswith("u:"))
    ).withColumn("units", F.array_distinct(F.transform("units", lambda t: F.regexp_extract(t, r"^u:(.*):[^:]*$", 1))))
    vectoriser = CountVectorizer(inputCol="units", outputCol="features", binary=True, vocabSize=EVERY_TOKEN)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30)
    model = Pipeline(stages=[vectoriser, kmeans]).fit(unit_boards)
    assigned = model.transform(unit_boards).select("cluster", "placement", "units")
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("boards"),
        F.avg("placement").alias("avg_placement"),
        (F.count(F.when(F.col("placement") <= 4, 1)) / F.count(F.lit(1))).alias("top4_rate"),
    )
    fielded = assigned.select("cluster", F.explode("units").alias("unit")).groupBy("cluster", "unit").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = fielded.withColumn("__r", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("n"), "unit")))
    core = top.filter("__r <= 3").join(stats.select("cluster", "boards"), "cluster").groupBy("cluster").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct(F.col("__r"), F.format_string(
            "%s (%.0f%%)", F.col("unit"), F.col("n") * 100.0 / F.col("boards"))))).getField("col2"), ", ").alias("core_units")
    )
    return stats.join(core, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"), "boards", "avg_placement", "top4_rate", "core_units"
    )
