"""What JSON documents hold: the type of every value, by its path.

A path joins member names with dots; the elements of an array have its
path and ``[]``. Spark infers one type for each path and turns values of
another type into nulls without a word, so documents are checked here
before they are loaded. Each one is walked on its own in a small Python
function; only counts leave a task.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructType

#: What a JSON value can be, by its Python type.
NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}
#: The values that each column type takes, besides null.
TAKES = {StructType: ("object",), ArrayType: ("array",), StringType: ("string",), BooleanType: ("boolean",), LongType: ("integer",), DoubleType: ("integer", "number")}
LARGEST = 2**63


def values(document: object) -> Iterator[tuple[str, object]]:
    """Every value below the root, with its path."""
    todo = [("", document)]
    while todo:
        path, value = todo.pop()
        if path:
            yield path, value
        if isinstance(value, dict):
            todo += [(f"{path}.{name}" if path else name, member) for name, member in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", element) for element in value]


def accepted_types(schema: DataType, path: str = "") -> dict[str, tuple[str, ...]]:
    """The types that a column of this schema takes at each of its paths."""
    out = {path: (*TAKES[type(schema)], "null")} if path else {}
    if isinstance(schema, StructType):
        for field in schema.fields:
            out |= accepted_types(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(schema, ArrayType):
        out |= accepted_types(schema.elementType, f"{path}[]")
    return out


def type_profile(documents: DataFrame, schema: StructType) -> DataFrame:
    """Per path and type found in the JSON texts ``body``: ``documents``, ``occurrences`` and ``in_bronze``.

    ``in_bronze`` says whether ``schema`` has the path and takes the type.
    Of a member that an object repeats, the last one counts. Every body
    has to be valid JSON.
    """
    accepted = accepted_types(schema)

    def run(batches):
        for batch in batches:
            documents, occurrences = Counter(), Counter()
            for body in batch["body"]:
                found = Counter((path, NAMES[type(value)]) for path, value in values(json.loads(body)))
                documents.update(found.keys())
                occurrences.update(found)
            rows = [(*key, n, occurrences[key], key[1] in accepted.get(key[0], ())) for key, n in documents.items()]
            yield pd.DataFrame(rows, columns=["path", "type", "documents", "occurrences", "in_bronze"])

    found = documents.select("body").mapInPandas(run, "path string, type string, documents long, occurrences long, in_bronze boolean")
    return found.groupBy("path", "type").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"), F.first("in_bronze").alias("in_bronze"))


def misfits(body: Column, schema: StructType) -> Column:
    """The paths of a JSON text at which ``schema`` can't take the value, in order; ``$`` if the text is no JSON object.

    Fields that the schema lacks don't matter.
    """
    accepted = accepted_types(schema)

    def misfit(path: str, value: object) -> bool:
        kinds = accepted.get(path)
        return kinds is not None and (NAMES[type(value)] not in kinds or type(value) is int and "number" not in kinds and not -LARGEST <= value < LARGEST)

    @F.pandas_udf("array<string>")
    def find(bodies: pd.Series) -> pd.Series:
        out = []
        for text in bodies:
            try:
                document = json.loads(text or "")
            except ValueError:
                document = None
            out.append(sorted({path for path, value in values(document) if misfit(path, value)}) if isinstance(document, dict) else ["$"])
        return pd.Series(out)

    return find(body)
