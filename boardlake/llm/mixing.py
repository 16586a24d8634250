"""Mix sources to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by weight. A node that holds too few
tokens for its share takes what it has, and its siblings share the rest;
only when all siblings are full does the shortage reach their parent's
level. Each source then fills its budget with whole passes over its
documents and the first documents of one more pass, in seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from boardlake.llm.token_files import count_tokens
from boardlake.llm.tokens import vocabulary_definition
from boardlake.session import shared_dir
from boardlake.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
DOMAINS = ("web", "books", "reference", "forums")
#: Weights by level and name; others weigh 1.
WEIGHTS = {"domain": {"web": 4.0, "books": 3.0, "reference": 2.0, "forums": 1.0}, "lang": {"en": 5.0, "de": 2.0, "es": 2.0, "fr": 2.0}}
#: The budget as a share of all tokens, and how often a document may be used.
BUDGET_SHARE = 0.6
MAX_EPOCHS = 4
#: Documents of a source are ordered in so many parts, each of them small.
PARTS = 4096


def tree_columns() -> dict[str, Column]:
    """The tree of the ``documents`` table. It has no domains, so sources are dealt out among ``DOMAINS`` by checksum."""
    source = F.coalesce("source", F.lit("unknown"))
    return {"domain": F.get(F.array(*map(F.lit, DOMAINS)), (F.crc32(source) % len(DOMAINS)).cast("int")),
            "lang": F.coalesce("lang", F.lit("unknown")), "source": source}


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    given = F.create_map(*(F.lit(x) for item in weights.get(level, {"": 1.0}).items() for x in item))
    return F.coalesce(given[F.col(level)], F.lit(1.0))


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: Column, max_epochs: int) -> DataFrame:
    """Add ``budget`` to ``leaves``, one row for each path of ``levels`` with its ``tokens``.

    Among siblings the budget B settles at a common amount per weight:
    nodes below it are full, the others get their weight times it. With
    siblings in order of capacity per weight, it is the largest of (B -
    capacity before) / (weight from here on). Weights must be above 0.
    """
    nodes = leaves.withColumn("budget", total)
    for depth, level in enumerate(levels):
        path, parent = list(levels[:depth + 1]), list(levels[:depth])
        level_nodes = nodes.groupBy(*path).agg(F.first("budget").alias("above"), (F.sum("tokens") * max_epochs).cast("double").alias("room")).withColumn(
            "weight", _weight(level, weights))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("room") / F.col("weight"), level)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        onward = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        settled = level_nodes.withColumn("amount", (F.col("above") - before) / onward)
        shares = settled.select(*path, F.greatest(F.least("room", F.col("weight") * F.max("amount").over(siblings)), F.lit(0.0)).alias("budget"))
        nodes = nodes.drop("budget").join(shares, path)
    return nodes


def mix(docs: DataFrame, tree: Mapping[str, Column] | None = None, tokens: Column | None = None, weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
        budget_share: float | None = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its place in the tree, ``tokens`` and ``copies``, how often the mix uses it.

    ``tokens`` says how many tokens a row has; without it, they are counted
    with the vocabulary in ``TOKENIZER_DIR``. Without a ``budget_share``, the budget is the largest with which every
    node of the top level reaches its weight.

    A document is in a pass if its first token lies within the budget, so
    a source exceeds its own by less than one document. Documents without
    tokens, null texts among them, are never used. Rows of equal id stand
    next to each other in the order and are counted each.
    """
    tree = dict(tree or tree_columns())
    levels = list(tree)
    rows = docs.select("doc_id", *(c.alias(k) for k, c in tree.items()), F.col("text") if tokens is None else tokens.alias("tokens"))
    # The counts are read several times and are small, so they are written once.
    shared_dir(docs.sparkSession)
    rows = (count_tokens(rows, vocabulary_definition()) if tokens is None else rows).checkpoint()
    leaves = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    if budget_share is None:
        top = leaves.groupBy(levels[0]).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0").withColumn("weight", _weight(levels[0], weights))
        budget = top.agg(F.min(F.col("tokens") / F.col("weight")) * F.sum("weight") * max_epochs).first()[0]
    else:
        budget = float(leaves.agg(F.sum("tokens")).first()[0] or 0) * budget_share
    budgets = share_budget(leaves, levels, weights, F.lit(budget or 0.0), max_epochs)
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).cast("int")
    budgets = budgets.withColumn("passes", passes).select(*levels, "passes", (F.col("budget") - F.col("passes") * F.col("tokens")).alias("rest"))
    # The order of a pass is a hash; its first bits cut a source into parts whose sums place each part.
    ordered = rows.join(budgets, levels).withColumn("order", F.xxhash64(F.lit(seed), "passes", "doc_id")).withColumn("part", F.pmod(F.col("order"), F.lit(PARTS)))
    path = Window.partitionBy(*levels).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*levels, "part").agg(F.sum("tokens").alias("n")).select(*levels, "part", F.coalesce(F.sum("n").over(path), F.lit(0)).alias("part_at"))
    inside = Window.partitionBy(*levels, "part").orderBy("order", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    # Without this, rows that a join has dealt out by source would stay so, and a large source would be one task's.
    placed = ordered.repartition(*levels, "part").withColumn("at", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(parts, [*levels, "part"])
    once_more = (F.col("part_at") + F.col("at") < F.col("rest")).cast("int")
    return placed.select("doc_id", *levels, "tokens", F.when(F.col("tokens") > 0, F.col("passes") + once_more).otherwise(0).alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix uses, each as often as it does. Rows of equal id are used alike."""
    used = mix(docs, **options).groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")).filter("__copies > 0")
    repeated = docs.join(used, docs["doc_id"].eqNullSafe(F.col("__id"))).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return repeated.select(*docs.columns)


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the production mix uses each document."""
    return mix(read_table(spark, tables_dir, "documents"))
