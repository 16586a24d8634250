"""String helpers for file names, ids and JSON bodies."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Response bodies that parse to an empty value: null, false, any zero, and a
# string, array or object with nothing in it.
_EMPTY_JSON = r'^\s*(null|false|-?0(\.0+)?([eE][+-]?[0-9]+)?|""|\[\s*\]|\{\s*\})\s*$'


def file_name(path: Column) -> Column:
    """The last component of a path or URL."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_key(path: Column) -> Column:
    """The file name without folder and without a final ``.json``."""
    return F.regexp_replace(file_name(path), r"\.json$", "")


def file_stem_before_first_dot(path: Column) -> Column:
    """The file name without folder and without everything from the first dot."""
    return F.regexp_extract(file_name(path), r"^([^.]*)", 1)


def strip_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parses_as_json(body: Column) -> Column:
    """True when ``body`` is one JSON value; objects may repeat a field. Never null."""
    repeats_fields = body.rlike(r"^\s*[\[{]") & F.get_json_object(body, "$").isNotNull()
    return F.coalesce(F.try_parse_json(body).isNotNull() | repeats_fields, F.lit(False))


def is_non_empty_json(body: Column) -> Column:
    """True when ``body`` parses as JSON to a value that isn't empty, whatever the white space. Never null."""
    return parses_as_json(body) & ~F.coalesce(body.rlike(_EMPTY_JSON), F.lit(True))


def is_json_object(body: Column) -> Column:
    """True when ``body`` parses as a JSON object with at least one field. Never null."""
    return F.coalesce(body.rlike(r"^\s*\{"), F.lit(False)) & is_non_empty_json(body)


def is_json_array(body: Column) -> Column:
    """True when ``body`` parses as a JSON array with at least one element. Never null."""
    return F.coalesce(body.rlike(r"^\s*\["), F.lit(False)) & is_non_empty_json(body)


def whole_seconds_or_one(text: Column) -> Column:
    """A ``Retry-After`` value as whole seconds; 1 when absent or not whole."""
    digits = F.when(text.rlike(r"^[0-9]+$"), text.cast("bigint"))
    return F.coalesce(digits, F.lit(1).cast("bigint"))
