"""Exact search for the vectors of largest inner product, with metric trees.

All vectors are dealt to the nearest of a few pivots, and each group of
them becomes an M-tree: pages of near vectors below nodes that know their
pivot, the radius that covers all below them and the distance to their
parent's pivot. No vector below a node can have a larger product with a
query than the pivot's product plus the query's length times the radius,
so nodes are read best first, and those that can't reach the best matches
so far are left out. The stored distances rule many of them out before
any product with their own pivot is computed.

A query first searches the tree that it would belong to. Its matches
there are a floor for all other trees, and it goes only to those that can
still beat it. Nothing is approximate: what the bounds can't rule out is
read.
"""

from __future__ import annotations

from functools import partial
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from boardlake.llm import arrow_text
from boardlake.session import new_run_dir
from boardlake.sources.tables import read_table

#: Vectors are dealt to this many pivots at most. They only shape the trees; every vector is in one.
PIVOTS, ROWS_PER_PIVOT = 64, 256
#: A tree and a share of the queries hold at most about this many rows, which bounds a task's memory and time.
TREE_ROWS = QUERY_ROWS = 1 << 20
PAGE, FANOUT, QUERIES_AT_ONCE = 256, 16, 512
NOTHING = np.iinfo(np.int64).min
ENTRY = "tree int, share int, is_query int, vec_id long, vector binary, floor long"
MATCH = "query_id long, vec_id long, score long"


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=-1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as exact integers; they have to fit 64 bits."""
    largest = max(np.abs(x).max(initial=0) for x in (a, b))
    if float(largest) ** 2 * a.shape[-1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def reaches(bound: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """Whether a product of up to ``bound`` can reach ``floor``, allowing for rounding in the bound."""
    return bound + 0.5 + 1e-9 * np.abs(bound) >= floor


class Node:
    """A page of vectors, or a node with children. ``rows`` and ``distances`` of a page are in descending order of distance."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, pivot: np.ndarray, parent: np.ndarray):
        distances = lengths(vectors[rows].astype(np.float64) - pivot)
        self.pivot, self.radius, self.to_parent = pivot, distances.max(initial=0.0), float(lengths(pivot - parent))
        order = np.argsort(-distances, kind="stable")
        self.rows, self.distances, self.children = rows[order], distances[order], []
        if len(rows) > PAGE:
            pivots = vectors[self.rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]].astype(np.float64)
            nearest = nearest_pivots(vectors[self.rows], pivots)[0]
            for k in np.unique(nearest):
                group = self.rows[nearest == k]
                # Halving large groups keeps the tree low where vectors are all alike.
                for part in np.array_split(group, 2 if 2 * len(group) > len(rows) else 1):
                    self.children.append(Node(vectors, part, pivots[k], pivot))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, the first of equal ones, and the distance to it."""
    vectors = vectors.astype(np.float64)
    nearest = ((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)
    return nearest, lengths(vectors - pivots[nearest])


class Matches:
    """The best matches so far of a batch of queries, by score, then id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, most: int):
        self.ids, self.vectors, self.lengths, self.most = ids, vectors, lengths(vectors), most
        self.floor, self.least = floor, floor.copy()
        self.scores, self.found = np.full((len(ids), most), NOTHING), np.zeros((len(ids), most), np.int64)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where((scores >= self.least[queries][:, None]) & (ids != self.ids[queries][:, None]), scores, NOTHING)
        some = (scores > NOTHING).any(axis=1)
        queries, scores = queries[some], np.concatenate((self.scores[queries[some]], scores[some]), axis=1)
        found = np.concatenate((self.found[queries], np.broadcast_to(ids, (len(queries), len(ids)))), axis=1)
        # ~x turns the order around without overflow.
        best = np.lexsort((found, ~scores), axis=1)[:, :self.most]
        self.scores[queries], self.found[queries] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)
        self.least[queries] = np.maximum(self.floor[queries], self.scores[queries, -1])


def search(root: Node, ids: np.ndarray, vectors: np.ndarray, matches: Matches) -> None:
    """Read the tree best first for all queries at once; a node is read for those queries that it can still serve."""
    every, ticket = np.arange(len(matches.ids)), count()
    todo = []

    def put(node: Node, queries: np.ndarray) -> None:
        at_pivot = matches.vectors[queries].astype(np.float64) @ node.pivot
        bound = at_pivot + matches.lengths[queries] * node.radius
        if len(queries):
            heappush(todo, (-bound.max(), next(ticket), node, queries, at_pivot, bound))

    put(root, every)
    while todo:
        _, _, node, queries, at_pivot, bound = heappop(todo)
        still = reaches(bound, matches.least[queries])
        queries, at_pivot = queries[still], at_pivot[still]
        if not len(queries):
            continue
        length, least = matches.lengths[queries], matches.least[queries]
        if node.children:
            for child in node.children:
                put(child, queries[reaches(at_pivot + length * (child.to_parent + child.radius), least)])
            continue
        near = reaches(at_pivot + length * node.distances[:, None], least).any(axis=1)
        rows = node.rows[near]
        matches.add(queries, ids[rows], products(matches.vectors[queries], vectors[rows]))


def _unpack(column: pa.Array, kind: str, size: int) -> np.ndarray:
    return arrow_text.runs(column)[0].view(kind).reshape(-1, size)


def _search_trees(kind: str, size: int, most: int, batches):
    """Matches of the queries behind each tree; rows are in order of tree, share and whether they are queries."""
    tree, held, root, ids, vectors = None, [], None, None, None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("tree", "share", "is_query")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if a == b:
                continue
            part, key = batch.slice(a, b - a), tuple(keys[:2, a])
            if key != tree:
                tree, held, root = key, [], None
            rows = part["vec_id"].to_numpy(), _unpack(part["vector"], kind, size)
            if not keys[2, a]:
                held.append((rows[0].copy(), rows[1].copy()))
                continue
            if root is None:
                ids, vectors = (np.concatenate(x) for x in zip(*held))
                middle = np.round(vectors.mean(axis=0, dtype=np.float64))
                root, held = Node(vectors, np.arange(len(ids)), middle, middle), []
            floor = part["floor"].to_numpy()
            for k in range(0, len(floor), QUERIES_AT_ONCE):
                at = slice(k, k + QUERIES_AT_ONCE)
                matches = Matches(rows[0][at], rows[1][at], floor[at], most)
                search(root, ids, vectors, matches)
                query, place = np.nonzero(matches.scores > NOTHING)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (matches.ids[query], matches.found[query, place], matches.scores[query, place])], ["query_id", "vec_id", "score"])


def _deal(kind: str, size: int, pivots: np.ndarray, batches):
    """Pack vectors, shorter ones filled up with zeros, and find each one's pivot."""
    for batch in batches:
        flat, offsets = arrow_text.runs(batch["vector"])
        vectors = np.zeros((batch.num_rows, size), kind)
        counts = np.diff(offsets)
        vectors[np.repeat(np.arange(batch.num_rows), counts), np.arange(len(flat)) - np.repeat(offsets[:-1], counts)] = flat
        cell, distance = nearest_pivots(vectors, pivots)
        packed = arrow_text.binary(vectors.view(np.uint8).ravel(), np.arange(batch.num_rows + 1) * vectors.itemsize * size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cell.astype(np.int32)), pa.array(distance), batch["vec_id"], packed, batch["is_query"]], ["cell", "distance", "vec_id", "vector", "is_query"])


def _route(kind: str, size: int, trees: np.ndarray, pivots: np.ndarray, radii: np.ndarray, batches):
    """One row for each tree but its own that a query has to search."""
    for batch in batches:
        vectors, floor = _unpack(batch["vector"], kind, size), batch["floor"].to_numpy()
        open_ = reaches(vectors.astype(np.float64) @ pivots.T + lengths(vectors)[:, None] * radii, floor[:, None])
        open_ &= trees != batch["tree"].to_numpy()[:, None]
        query, k = np.nonzero(open_)
        at = pa.array(query)
        yield pa.RecordBatch.from_arrays(
            [pa.array(trees[k]), batch["share"].take(at), pa.array(np.ones(len(k), np.int32)), *(batch[c].take(at) for c in ("vec_id", "vector", "floor"))],
            ["tree", "share", "is_query", "vec_id", "vector", "floor"])


def best_matches(vectors: DataFrame, is_query: Column, most: int = 20, scale: float = 64.0) -> DataFrame:
    """For each query its ``most`` vectors of largest inner product: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Components count as
    floor(``scale`` * component). Queries are the rows for which
    ``is_query`` holds; candidates are all rows with another id. Equal
    scores go by id. Rows without an id, without a vector, or with a null
    or non-finite component take no part. Of vectors of different length,
    the shorter one ends in zeros. Repeated rows are candidates each.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-search")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(scale)))
    vectors.filter(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).cast("int").alias("is_query"), whole.alias("vector")).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    largest = F.greatest(F.max(F.array_max("vector")), -F.min(F.array_min("vector")))
    n, queries, size, largest = stored.agg(F.count(F.lit(1)), F.sum("is_query"), F.max(F.size("vector")), largest).first()
    if not queries or not size:
        nothing = F.lit(0).cast("long")
        return stored.limit(0).select(nothing.alias("query_id"), F.lit(0).alias("rank"), nothing.alias("vec_id"), nothing.alias("score"))
    kind = next(k for k in ("<i1", "<i2", "<i4", "<i8") if largest <= np.iinfo(k).max)
    chosen = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(PIVOTS, n // ROWS_PER_PIVOT))).select("vector").collect()
    pivots = np.array(sorted({tuple([*r["vector"], *[0] * (size - len(r["vector"]))]) for r in chosen}), np.float64)
    stored.mapInArrow(partial(_deal, kind, size, pivots), "cell int, distance double, vec_id long, vector binary, is_query int").write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")

    # A cell of many like vectors becomes several trees.
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).orderBy("cell").collect()
    parts = [-(-r["n"] // min(TREE_ROWS, -(-2 * n // len(pivots)))) for r in sizes]
    first = np.concatenate(([0], np.cumsum(parts)))
    dealt = spark.createDataFrame([(r["cell"], int(a), int(p)) for r, a, p in zip(sizes, first, parts)], "cell int, first int, parts int")
    # One row for each of at most PIVOTS cells.
    trees = cells.join(F.broadcast(dealt), "cell").withColumn("tree", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int"))
    shares = -(-queries // QUERY_ROWS)
    members = trees.select("tree", F.lit(0).alias("is_query"), "vec_id", "vector", F.lit(NOTHING + 1).alias("floor"))
    asked = trees.filter("is_query = 1").select("tree", "vec_id", "vector").withColumn("share", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shares)).cast("int"))

    def searched(rows: DataFrame, tasks: int) -> DataFrame:
        placed = rows.repartition(int(tasks), "tree", "share").sortWithinPartitions("tree", "share", "is_query")
        return placed.mapInArrow(partial(_search_trees, kind, size, most), MATCH)

    fields = [field.split()[0] for field in ENTRY.split(", ")]
    home = asked.select("tree", F.lit(0).alias("share"), F.lit(1).alias("is_query"), "vec_id", "vector", F.lit(NOTHING + 1).alias("floor"))
    searched(members.withColumn("share", F.lit(0)).select(*fields).unionByName(home), first[-1]).write.parquet(f"{folder}/home")
    near = spark.read.parquet(f"{folder}/home")
    floors = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count(F.lit(1)) >= most, F.min("score")).alias("floor"))
    with_floor = asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(NOTHING + 1)))
    heads = [np.repeat(x, parts, axis=0) for x in (pivots[[r["cell"] for r in sizes]], np.array([r["radius"] for r in sizes]))]
    others = with_floor.select("tree", "share", "vec_id", "vector", "floor").mapInArrow(partial(_route, kind, size, np.arange(first[-1], dtype=np.int32), *heads), ENTRY)
    copies = members.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(int(shares) - 1))))
    far = searched(copies.select(*fields).unionByName(others.select(*fields)), first[-1] * shares)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.unionByName(far).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return best_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
