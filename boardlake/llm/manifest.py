"""Merkle manifests: prove that a document belongs to a dataset and is unchanged.

Every document is a leaf. Each source has a tree of its own, whose leaves
are in order of document id, and the roots of the sources are the leaves
of one more tree, so that a source can be checked or replaced alone.

A tree is built level by level with joins of the level to itself: from a
node's number follow the numbers of its siblings, those siblings are
looked up by equality, and the first node of each run of siblings makes
their parent. A level is a third of the one below, and is stored before
the next one starts. Proofs then go down the same levels: children take
over the proof of their parent and add their own siblings in front.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from boardlake.session import new_run_dir

ARITY = 3
#: The columns of a document that its digest covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """The SHA-256 of the joined parts, in lowercase hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(**changed: Column) -> Column:
    """The digest of a document: of each covered column its length in bytes, a colon and the value, or ``-`` for null.

    ``changed`` gives other values for some columns.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in COVERED]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def numbered(rows: DataFrame, tree: str, order: list[str], folder: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0, as ``at``, in order of ``order``; ``n`` is how many the tree has.

    Rows are dealt out by ranges, so a tree of any size spreads over many
    tasks; the stored parts then only need the sizes of those before them.
    """
    placed = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order, "digest")
    placed.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder)
    parts = placed.groupBy(tree, "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(tree)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(tree, "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n"))
    return placed.join(parts, [tree, "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def sibling(at: Column, k: int, arity: int) -> Column:
    """The number of a node's ``k``-th other sibling."""
    if arity == 2:
        return at.bitwiseXOR(F.lit(1).cast("long"))
    slot = F.pmod(at, F.lit(arity))
    return at - slot + F.pmod(slot + k, F.lit(arity))


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``left`` and ``right``: the joined digests of each node's siblings on either side."""
    found, left, right = nodes, [], []
    for k in range(1, arity):
        other = nodes.select("tree", F.col("at").alias(f"at{k}"), F.col("digest").alias(f"digest{k}"))
        found = found.withColumn(f"at{k}", sibling(F.col("at"), k, arity)).join(other, ["tree", f"at{k}"], "left")
        known = F.coalesce(f"digest{k}", F.lit(""))
        left.append(F.when(F.col(f"at{k}") < F.col("at"), known).otherwise(""))
        right.append(F.when(F.col(f"at{k}") > F.col("at"), known).otherwise(""))
    # The k-th sibling is k slots on, and the count starts again at slot 0, so both sides are in order.
    return found.select(*nodes.columns, F.concat(*left).alias("left"), F.concat(*right).alias("right"))


def build_levels(leaves: DataFrame, folder: str, arity: int) -> list[DataFrame]:
    """Store each level of the trees over ``leaves`` (tree, at, n, digest and more) below ``folder``, the leaves first.

    The top node of a tree has ``n`` = 1 and no siblings.
    """
    spark, levels, nodes = leaves.sparkSession, [], leaves
    while True:
        path = f"{folder}/{len(levels)}"
        with_siblings(nodes, arity).write.parquet(path)
        levels.append(spark.read.parquet(path))
        below = levels[-1].filter("n > 1")
        if below.isEmpty():
            return levels
        nodes = below.filter(F.pmod("at", F.lit(arity)) == 0).select(
            "tree", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("n") / arity).alias("n"), digest("digest", "right").alias("digest"))


def tops(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree: ``tree`` and ``digest``."""
    return reduce(DataFrame.unionByName, (level.filter("n = 1").select("tree", "digest") for level in levels))


def with_paths(levels: list[DataFrame], above: DataFrame, folder: str, arity: int) -> DataFrame:
    """The leaves with their ``path`` and what else ``above`` (tree, path and more) holds for their tree.

    All levels but the leaves are stored below ``folder``.
    """
    more = [c for c in above.columns if c not in ("tree", "path")]
    for number in reversed(range(len(levels))):
        level = levels[number]
        found = level.filter("n = 1").join(above, "tree")
        if number + 1 < len(levels):
            lower = level.filter("n > 1").withColumn("run", F.floor(F.col("at") / arity)).join(parents, ["tree", "run"])
            found = found.unionByName(lower.withColumn("path", F.concat(F.array(F.struct("left", "right")), "higher")).drop("run", "higher"))
        if number:
            found.select("tree", F.col("at").alias("run"), F.col("path").alias("higher"), *more).write.parquet(f"{folder}/{number}")
            parents = level.sparkSession.read.parquet(f"{folder}/{number}")
    return found


def dataset_proofs(docs: DataFrame, keep: tuple[str, ...] = (), arity: int = ARITY) -> DataFrame:
    """Build the manifest of ``docs`` and return each row's proof.

    Per row: ``doc_id``, the columns in ``keep``, ``leaf``, ``subroot``
    (of its source), ``root`` and ``path``: for each level from the leaf
    up, the joined digests of the siblings to the left and to the right.
    Null sources form a source of their own, the first one. Rows that
    share an id are ordered by their digest; null ids come first. An empty
    table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "manifest")
    # Nulls sort before the mark that other sources start with.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    kept = [F.col(name).alias(f"kept_{name}") for name in keep]
    docs.select(tree.alias("tree"), F.col("doc_id").alias("id"), row_digest().alias("digest"), *kept).write.parquet(f"{folder}/digests")
    rows = numbered(spark.read.parquet(f"{folder}/digests"), "tree", ["id"], f"{folder}/leaves")
    levels = build_levels(rows, f"{folder}/levels", arity)
    sources = tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    source_levels = build_levels(numbered(sources, "tree", ["id"], f"{folder}/sources"), f"{folder}/source-levels", arity)
    root = tops(source_levels).select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    of_source = with_paths(source_levels, root, f"{folder}/source-paths", arity).select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(levels, of_source, f"{folder}/paths", arity).select(
        F.col("id").alias("doc_id"), *(F.col(f"kept_{name}").alias(name) for name in keep), F.col("digest").alias("leaf"), "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a path, level by level and left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def verified_copies(docs: DataFrame, **received: Column) -> DataFrame:
    """Build the manifest of ``docs``, then check copies of its rows whose columns ``received`` may have changed.

    Per row: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (all siblings of its path), ``folded_root``, which the copy leads to,
    and whether that is the ``root``.
    """
    proofs = dataset_proofs(docs.select(*COVERED, row_digest(**received).alias("received_leaf")), keep=("received_leaf",))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded(F.col("received_leaf"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
