"""Group documents whose texts are nearly the same.

Texts are compared as bags of five-word shingles, by weighted Jaccard
similarity. Signatures come from Poisson processes: each shingle has one
for the first of its occurrences, one for the second, one for the next
two, the next four and so on, and a document sees the part of them that
lies below its own count. A process is followed only while it can still
lower the signature, so a long text costs little more than reading it.
Two signatures agree in a place with the probability of the similarity.

Documents that agree in a band of places share a bucket. Rows are sorted by
bucket and cut anywhere, so a bucket of any size spreads over many tasks,
and who meets whom follows from the order. That joins most near copies;
what then still shares a large bucket without being of one class is
compared in full, block by block. Every link is verified on the texts
themselves.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from boardlake.llm import arrow_text
from boardlake.llm.word_runs import Words, mix
from boardlake.operators.graphs import component_labels
from boardlake.session import shared_dir
from boardlake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 32 bands of 4 places, a pair of similarity 0.8 is missed once in twenty million.
BANDS, BAND_PLACES = 32, 4
PLACES = BANDS * BAND_PLACES
#: In buckets of up to one more than NEIGHBOURS documents all meet. In larger ones each meets the first and the NEXT_FEW before it, and blocks follow.
NEIGHBOURS, NEXT_FEW = 8, 2
PLACED = ["bucket", "place", "id", "class"]
#: Two bits of each place tell most chance meetings from links before any text moves. With a similarity of 0.8,
#: fewer places than this agree once in a hundred million pairs.
SKETCH = ["low1", "low2", "high1", "high2"]
AGREEING = 84
#: How many texts a block holds, about, and how many shingles are multiplied at once.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 4096
#: Similar texts have numbers of shingles within a factor of 1.25, so they are of the same or of adjacent lengths.
LENGTH_FACTOR = 1.26


def bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all rows as (row, hash, count). A row of one to four words is one shingle."""
    rows, sizes = words.rows(), np.diff(words.offsets)
    at = np.flatnonzero(np.arange(len(rows)) + SHINGLE_WORDS <= words.offsets[1:][rows])
    hashes, owner = words.runs(SHINGLE_WORDS, at), rows[at]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == n)
        hashes = np.concatenate((hashes, words.runs(n, words.offsets[:-1][short])))
        owner = np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    h, r = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (r[1:] != r[:-1])))) if len(h) else np.empty(0, int)
    return r[first], h[first], np.diff(np.append(first, len(h)))


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row the earliest point in each of ``PLACES`` places; a row without shingles has infinity."""
    out = np.full((n_rows, PLACES), np.inf)
    active = [(row, mix(shingle), np.zeros(len(row)), np.ones(len(row)), count)]
    level = 0
    while (more := count > 2**level).any():
        low = np.full(int(more.sum()), float(2**level))
        active.append((row[more], mix(shingle[more] + np.uint64(level + 1)), low, low, count[more]))
        level += 1
    r, seed, low, width, count = (np.concatenate(x) for x in zip(*active))
    time, latest = np.zeros(len(r)), np.full(n_rows, np.inf)
    while len(r):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(seed)) / width
        other = mix(seed ^ np.uint64(0xD1B54A32D192ED03))
        # Points above the document's own count belong to documents with more of the shingle.
        inside = (low + width * _uniform(mix(other)) <= count) & (time < latest[r])
        np.minimum.at(out.reshape(-1), r[inside] * PLACES + (other[inside] % np.uint64(PLACES)).astype(np.int64), time[inside])
        going = np.flatnonzero(np.bincount(r, minlength=n_rows))
        latest[going] = out[going].max(axis=1)
        on = time < latest[r]
        r, seed, low, width, count, time = r[on], seed[on], low[on], width[on], count[on], time[on]
    return out


def _sign(batches):
    for part in arrow_text.slices(batches, "text"):
        row, shingle, count = bags(Words(part["text"]))
        n = part.num_rows
        signed = signatures(row, shingle, count, n).view(np.uint64)
        sketch = [pa.array(np.packbits(mix(signed) >> np.uint64(bit) & np.uint64(1) > 0, axis=1).view(np.int64)[:, k]) for bit in (0, 1) for k in (0, 1)]
        signed = signed.reshape(n, BANDS, BAND_PLACES)
        bands = np.full((n, BANDS), 0, np.uint64)
        for k in range(BAND_PLACES):
            bands = mix(bands + signed[:, :, k])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        digests = []
        for salt in (1, 2):
            digest = np.zeros(n, np.uint64)
            np.add.at(digest, row, mix(shingle + np.uint64(salt)) * count.astype(np.uint64))
            digests.append(pa.array(digest.view(np.int64)))
        shingles = np.bincount(row, count, n).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part["id"], *digests, pa.array(shingles), *sketch, arrow_text.ragged(bands.view(np.int64).ravel(), np.arange(n + 1) * BANDS)],
            ["id", "bag", "bag2", "shingles", *SKETCH, "bands"]).filter(pa.array(shingles > 0))


def _pack(batches):
    packer = zstandard.ZstdCompressor()
    for part in arrow_text.slices(batches, "text"):
        texts = [t.encode() for t in arrow_text.texts(part, "text")]
        yield pa.RecordBatch.from_arrays(
            [part["id"], pa.array([len(t) for t in texts], pa.int64()), pa.array([packer.compress(t) for t in texts], pa.binary())], ["id", "size", "packed"])


def _compare(batches):
    unpacker = zstandard.ZstdDecompressor()
    for part in arrow_text.slices(batches, "size"):
        sides = []
        for name in ("packed_a", "packed_b"):
            texts = pa.array([unpacker.decompress(t) for t in part[name].to_pylist()], pa.large_binary())
            row, shingle, count = bags(Words(texts.cast(pa.large_string())))
            sides.append((mix(shingle + mix(row.astype(np.uint64))), row, count))
        (a, row_a, count_a), (b, row_b, count_b) = sides
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        total = lambda row, count: np.bincount(row, count, part.num_rows)
        both = total(row_a[i], np.minimum(count_a[i], count_b[j]))
        similar = both >= SIMILARITY * (total(row_a, count_a) + total(row_b, count_b) - both) - 1e-9
        yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(pa.array(similar))


def _verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    side = lambda name: texts.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("packed").alias(f"packed_{name}"))
    # Pairs are few bytes but much work, so their number of tasks is fixed, or they would all end up in one.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.repartition(tasks, "a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("size"), "packed_a", "packed_b").mapInArrow(_compare, "a long, b long").checkpoint()


def _alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether two lists of rows may be links: of different classes, and of sketches that agree enough."""
    low1, low2, high1, high2 = (x[4:] ^ y[4:]).view(np.uint64)
    return (x[3] != y[3]) & (np.bitwise_count(low1 | high1) + np.bitwise_count(low2 | high2) <= PLACES - AGREEING)


def _meet(number: int, batches):
    """Pairs of documents of different classes from rows in order of bucket and place.

    In round 0 each document meets the first of its bucket, in round 1 also
    those before it. The rows at both ends of a task come out too, without
    a partner, as their bucket may go on in the next task.
    """
    def met(a, b):
        nothing = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), *[nothing] * 3], ["a", "b", "bucket", "place", "class"])

    def edge(rows):
        bucket, place, ids, classes = map(pa.array, rows[:4])
        return pa.RecordBatch.from_arrays([ids, pa.nulls(len(ids), pa.int64()), bucket, place, classes], ["a", "b", "bucket", "place", "class"])

    # The last rows of the bucket so far, how many rows it had before them, and its first row.
    last, skipped, first = np.empty((len(PLACED + SKETCH), 0), np.int64), 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.stack([batch[c].to_numpy() for c in PLACED + SKETCH])
        if first is None:
            yield edge(new[:, :NEIGHBOURS])
        rows = np.concatenate((last, new), axis=1)
        bucket, ids = rows[0], rows[2]
        starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(bucket))))
        firsts = rows[:, starts]
        if last.size:
            firsts[:, 0] = first
        at = np.arange(len(bucket)) - starts[run] + np.where(run == 0, skipped, 0)
        fresh = np.arange(len(bucket)) >= last.shape[1]
        i = np.flatnonzero(fresh)
        i = i[_alike(rows[:, i], firsts[:, run[i]])]
        yield met(firsts[2][run[i]], ids[i])
        for k in range(1, NEIGHBOURS + 1) if number else ():
            i = np.flatnonzero(fresh[k:] & (run[k:] == run[:-k]) & ((at[k:] <= NEIGHBOURS) | (k <= NEXT_FEW))) + k
            i = i[_alike(rows[:, i], rows[:, i - k])]
            yield met(ids[i - k], ids[i])
        begin = max(starts[-1], len(bucket) - NEIGHBOURS)
        last, skipped, first = rows[:, begin:], int(at[begin]), firsts[:, -1]
    if last.size:
        yield edge(last)


def _meetings(banded: DataFrame, number: int) -> DataFrame:
    """Pairs (a, b), a < b, of documents of different classes that meet in round ``number``; a pair may come up in several buckets."""
    # Round 0 also finds out who shares a bucket with anyone, so nothing is screened there.
    sketch = SKETCH if number else [F.lit(0).cast("long").alias(c) for c in SKETCH]
    each = banded.select("id", "class", *sketch, F.explode("bands").alias("bucket"))
    placed = each.withColumn("place", F.xxhash64("bucket", "id", F.lit(number)) if number else F.col("id")).select(*PLACED, *SKETCH)
    met = placed.repartitionByRange("bucket", "place").sortWithinPartitions("bucket", "place").mapInArrow(
        partial(_meet, number), "a long, b long, bucket long, place long, class long").checkpoint()
    # A few rows for each task.
    edges = met.filter("b is null").select("bucket", "place", F.col("a").alias("id"), "class").distinct()
    order = Window.partitionBy("bucket").orderBy("place", "id")
    before = F.array(*(F.lag(F.struct("id", "class"), k).over(order) for k in range(1, NEIGHBOURS + 1)))
    across = edges.select("id", "class", before.alias("before")).select("id", "class", F.explode("before").alias("other")).filter("other.class <> class")
    return met.filter("b is not null").select("a", "b").unionByName(across.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")))


def _block(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of a block's texts as (row, hash), with a hash for each occurrence, and how many each text has."""
    unpacker = zstandard.ZstdDecompressor()
    texts = pa.array([unpacker.decompress(t) for t in packed.to_pylist()], pa.large_binary())
    row, shingle, count = bags(Words(texts.cast(pa.large_string())))
    occurrence = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(row, count), mix(np.repeat(shingle, count) + mix(occurrence.astype(np.uint64))), np.bincount(row, count, len(packed))


def _common(a: tuple, b: tuple) -> np.ndarray:
    """How many shingles each text of block ``a`` has in common with each of block ``b``."""
    both, sides = np.intersect1d(a[1], b[1]), []
    for row, shingle, sizes in (a, b):
        at = np.searchsorted(both, shingle)
        shared = np.flatnonzero(both[np.minimum(at, len(both) - 1)] == shingle) if len(both) else np.empty(0, int)
        shared = shared[np.argsort(at[shared])]
        sides.append((row[shared], at[shared], len(sizes)))
    total = np.zeros((len(a[2]), len(b[2])))
    for start in range(0, len(both), BLOCK_SHINGLES):
        held = []
        for row, at, n in sides:
            here = slice(*np.searchsorted(at, (start, start + BLOCK_SHINGLES)))
            held.append(np.zeros((n, min(BLOCK_SHINGLES, len(both) - start)), np.float32))
            held[-1][row[here], at[here] - start] = 1
        total += held[0] @ held[1].T
    return total


def _compare_blocks(batches):
    """One link for each two classes that have any between the two blocks of a row."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, classes, packed = ([batch[f"{name}_{side}"][i].values for side in "ab"] for name in ("ids", "classes", "packed"))
            a, b = map(_block, packed)
            common = _common(a, b)
            of_a, of_b = (c.to_numpy() for c in classes)
            links = (common >= SIMILARITY * (a[2][:, None] + b[2] - common) - 1e-9) & (of_a[:, None] != of_b)
            x, y = np.nonzero(links)
            _, one = np.unique(np.stack((of_a[x], of_b[y])), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays([ids[0].take(pa.array(x[one])), ids[1].take(pa.array(y[one]))], ["a", "b"])


def _links_in_large_buckets(classed: DataFrame, packed: DataFrame) -> DataFrame:
    """Links (a, b) that join all documents of different classes which share a large bucket and are similar enough.

    Documents that large buckets connect form a group. It is cut into
    blocks of about equal length, and each two blocks are compared in one
    go, text by text. A class that fills blocks of its own is not compared
    with itself.
    """
    each = classed.select("id", "class", F.explode("bands").alias("bucket"))
    large = each.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("a"), F.min("class").alias("least"), F.max("class").alias("most")).filter(
        (F.col("n") > NEIGHBOURS + 1) & (F.col("least") < F.col("most"))).select("bucket", "a")
    groups = component_labels(each.join(large, "bucket").select("a", F.col("id").alias("b")).distinct())
    length = F.floor(F.log("shingles") / F.log(F.lit(LENGTH_FACTOR)))
    members = classed.join(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "id").select("id", "class", "group", length.alias("length")).join(packed, "id").checkpoint()
    by_class = members.groupBy("group", "length", "class").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).withColumn(
        "own", F.when(F.col("n") >= BLOCK_TEXTS, F.col("class")).otherwise(-1))
    cut = F.ceil(F.greatest(F.sum("n") / BLOCK_TEXTS, F.sum("bytes") / arrow_text.SLICE_BYTES))
    parts = by_class.groupBy("group", "length", "own").agg(cut.alias("parts"))
    dealt = members.join(by_class.join(parts, ["group", "length", "own"]).select("group", "length", "class", "own", "parts"), ["group", "length", "class"])
    blocks = dealt.groupBy("group", "length", "own", F.pmod(F.xxhash64("id"), "parts").alias("part")).agg(
        F.min("id").alias("block"), F.collect_list(F.struct("id", "class", "packed")).alias("rows")).checkpoint()
    one, other = (blocks.select("group", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "length", "own"))) for side in "ab")
    pairs = one.join(other, "group").filter(
        "block_a <= block_b and abs(length_a - length_b) <= 1 and (own_a <> own_b or own_a = -1)").select("block_a", "block_b")
    side = lambda name: blocks.select(F.col("block").alias(f"block_{name}"), F.col("rows.id").alias(f"ids_{name}"), F.col("rows.class").alias(f"classes_{name}"), F.col("rows.packed").alias(f"packed_{name}"))
    return pairs.join(side("a"), "block_a").join(side("b"), "block_b").drop("block_a", "block_b").mapInArrow(_compare_blocks, "a long, b long").checkpoint()


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """Per document id: ``doc_id``, ``class_id`` (the smallest id of its class) and ``class_size``.

    Documents are in one class if a chain of links joins them; a link is
    a similarity of 0.8 or more. Texts of equal bags count as one from the
    start. Empty and null texts resemble nothing. Rows without an id are
    left out; rows that share an id share the smallest class of any.

    First, each document is compared with the one that comes first in most
    of its buckets, which settles nearly all. After that only documents of
    different classes meet: all of them in small buckets, neighbours in
    larger ones. What is left in larger ones is compared in full.
    """
    shared_dir(docs.sparkSession)
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.mapInArrow(_sign, f"id long, bag long, bag2 long, shingles long, {' long, '.join(SKETCH)} long, bands array<long>").checkpoint()
    first = signed.groupBy("bag", "bag2").agg(F.min("id").alias("first"))
    member = signed.select("id", "bag", "bag2").join(first, ["bag", "bag2"]).select("id", "first")
    banded = signed.join(first.select(F.col("first").alias("id")), "id", "left_semi").select("id", "shingles", *SKETCH, "bands")
    met = _meetings(banded.withColumn("class", F.col("id")), 0)
    near = met.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    banded = banded.join(near, "id", "left_semi").checkpoint()
    packed = texts.mapInArrow(_pack, "id long, size long, packed binary").join(near, "id", "left_semi").checkpoint()
    most = met.groupBy("b", "a").agg(F.count(F.lit(1)).alias("n")).groupBy("b").agg(F.max(F.struct("n", (-F.col("a")).alias("a"))).alias("most"))
    links = _verified(packed, most.select((-F.col("most.a")).alias("a"), "b"))
    for more in (lambda classed: _verified(packed, _meetings(classed, 1)), lambda classed: _links_in_large_buckets(classed, packed)):
        labels = component_labels(links).checkpoint()
        classed = banded.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component")
        links = labels.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(more(classed))
    labels = component_labels(links).checkpoint()
    classes = member.join(labels.select(F.col("node").alias("first"), "component"), "first", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "first").alias("class_id"))
    every = docs.filter("doc_id is not null").select("doc_id").distinct().join(classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "doc_id", "left")
    every = every.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    return every.join(every.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size")), "class_id").select("doc_id", "class_id", "class_size")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents into classes of near copies."""
    return near_copy_classes(read_table(spark, tables_dir, "documents"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its class, and those without an id."""
    others = near_copy_classes(docs.select("doc_id", "text")).filter("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
