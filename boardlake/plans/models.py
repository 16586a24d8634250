"""Model training and clustering jobs over the silver tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from boardlake.operators import models, silver
from boardlake.session import new_run_dir
from boardlake.sources.tables import bronze_matches


def _boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All boards as tokens, saved in a folder of this run: learning reads them many times."""
    path = new_run_dir(spark, "boards")
    bronze = bronze_matches(spark, tables_dir)
    tables = silver.silver_tables(bronze, silver.players_with_boards(bronze))
    boards = models.board_tokens(tables["tft_participants"], tables["tft_units"], tables["tft_unit_items"], tables["tft_traits"])
    boards.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def train_and_score_top4(spark: SparkSession, tables_dir: str, model_dir: str) -> tuple[DataFrame, dict]:
    """Train on games not held out, save the model, score held-out games.

    Returns the scored rows and the held-out quality report (also saved
    next to the model as ``quality.json``).
    """
    boards = _boards(spark, tables_dir)
    model = models.train_top4_model(boards)
    model.write().overwrite().save(f"{model_dir}/model")
    scored = models.score_held_out(model, boards).cache()
    quality = models.held_out_quality(scored)
    spark.createDataFrame([(json.dumps(quality),)], "report string").write.mode("overwrite").text(
        f"{model_dir}/quality"
    )
    return scored.select("gameId", "puuid", "p_top4"), quality


def top4_board_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, _ = train_and_score_top4(spark, tables_dir, new_run_dir(spark, "top4-board-model"))
    return scored


def comp_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.comp_clusters(_boards(spark, tables_dir))
