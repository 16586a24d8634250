"""Find credentials in texts, also those that only make sense together.

Assignments to secret names, access key ids and long hexadecimal strings
are reported wherever they stand. A user name, an endpoint or a bare
40-character key means little alone: such weak candidates are reported
only if the parts that complete a credential lie within the same scope, a
stretch of text around them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from boardlake.sources.tables import read_table

#: How many characters may lie between the parts of one credential.
SCOPE_CHARS = 300

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"


@dataclass(frozen=True)
class Kind:
    """``pattern`` must match ``least`` characters, in its group ``group``; ``role`` is the part it plays in a credential."""

    name: str
    pattern: str
    group: int
    least: int
    role: str
    weak: bool = False


#: In the order in which spans that start together are listed.
KINDS = [
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, SECRET),
    # Asking for the least length at once changes nothing here: a run that is too short has no longer part.
    Kind("access", r"AKIA[A-Z0-9]{12,}", 0, 16, IDENTIFIER),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32, SECRET),
    Kind("user", r"""(?i)\b(user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+_.-]+)""", 2, 3, IDENTIFIER, True),
    Kind("key", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])(?=[A-Za-z0-9+/]{0,39}[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, SECRET, True),
    Kind("endpoint", r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", 0, 8, ENDPOINT, True),
]


def _matches(text: Column, kind: Kind, place: int) -> Column:
    """Each match with the lengths of the text before it and of itself; positions follow by adding them up."""
    every = F.zip_with(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), F.regexp_extract_all(text, F.lit(kind.pattern), kind.group),
        lambda whole, value: F.struct(F.length(whole).alias("length"), (F.length(value) >= kind.least).alias("long_enough")))
    found = F.zip_with(every, F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(every)), lambda m, gap: F.struct(
        F.lit(place).alias("kind"), F.length(gap).alias("gap"), m["length"].alias("length"), m["long_enough"].alias("long_enough")))
    numbered = F.transform(found, lambda m, i: F.struct(m["kind"].alias("kind"), i.alias("i"), m["gap"].alias("gap"), m["length"].alias("length"), m["long_enough"].alias("long_enough")))
    return F.when(text.rlike(kind.pattern), numbered).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,length:int,long_enough:boolean>>"))


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans``, a list of (start, place, kind, end, weak) in order of start.

    Positions count code points; ``end`` is exclusive, ``place`` the
    kind's number in ``KINDS``. Null and empty texts have no spans, and
    repeated rows each get theirs. Parts of one document are joined by
    windows over their positions: a weak identifier needs a secret with at
    most ``scope_chars`` between them, a weak secret an identifier, an
    endpoint both.
    A weak span inside another one is left out.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*(_matches(text, k, i) for i, k in enumerate(KINDS))).alias("m"))
    # A row without matches goes on as one row without a kind; so does a match that is too short.
    each = found.select("row", "doc_id", F.explode_outer("m").alias("m")).select("row", "doc_id", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    placed = each.withColumn("end", end).select(
        "row", "doc_id", F.when(F.col("long_enough"), F.col("kind")).alias("kind"), (F.col("end") - F.col("length")).alias("start"), "end")
    has = lambda field, wanted: F.col("kind").isin([i for i, k in enumerate(KINDS) if getattr(k, field) == wanted])
    # Both windows grow from their first row; one that shrinks towards the end would be summed up anew for each row.
    back, ahead = (Window.partitionBy("row").orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.asc("start"), F.desc("start")))
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    of = lambda role, column: F.when(has("role", role), F.col(column))
    near = {role: F.coalesce(F.max(of(role, "end")).over(back) >= F.col("start") - scope_chars, F.lit(False))
            | F.coalesce(F.min(of(role, "start")).over(ahead) <= F.col("end") + scope_chars, F.lit(False)) for role in (IDENTIFIER, SECRET)}
    joined = placed.select(
        "*", has("weak", True).alias("weak"), near[IDENTIFIER].alias("identifier_near"), near[SECRET].alias("secret_near"),
        F.coalesce(F.max(F.when(F.col("kind").isNotNull(), F.col("end"))).over(earlier) > F.col("start"), F.lit(False)).alias("inside"))
    completed = (F.when(has("role", IDENTIFIER), F.col("secret_near")).when(has("role", SECRET), F.col("identifier_near"))
                 .otherwise(F.col("identifier_near") & F.col("secret_near")))
    names = F.array(*(F.lit(k.name) for k in KINDS))
    span = F.when(F.col("kind").isNotNull() & (~F.col("weak") | completed & ~F.col("inside")), F.struct(
        "start", F.col("kind").alias("place"), F.get(names, F.col("kind")).alias("kind"), "end", "weak"))
    return joined.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document; per document the counts of strong kinds and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.filter("spans", lambda s: ~s["weak"])), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
