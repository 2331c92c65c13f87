"""Key lookups on VARIANT documents with the feed's default semantics.

A key that is present with an explicit JSON ``null`` counts as present: its
default is not applied and its value reads as SQL NULL. That is why events are
read as VARIANT rather than through ``from_json`` into structs, which would
merge absent keys with nulls.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def node(v: Column, path: str) -> Column:
    """The value at ``path`` as VARIANT; SQL NULL only when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def has(v: Column, path: str) -> Column:
    """True when the key exists, even with a JSON null value."""
    return node(v, path).isNotNull()


def text(v: Column, path: str) -> Column:
    """The value at ``path`` as text; NULL when absent or a JSON null."""
    return F.try_variant_get(v, path, "string")


def opt(v: Column, path: str, default: Column | str) -> Column:
    """Text at ``path`` when the key exists (a JSON null gives NULL), else the default."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.when(has(v, path), text(v, path)).otherwise(d)


def kind(v: Column, path: str) -> Column:
    """Type name of the value at ``path``: STRING, OBJECT<...>, ARRAY<...>, VOID for null."""
    return F.schema_of_variant(node(v, path))


def is_string(v: Column, path: str) -> Column:
    return kind(v, path) == F.lit("STRING")


def is_object(v: Column, path: str) -> Column:
    return kind(v, path).startswith("OBJECT")


def is_array(v: Column, path: str) -> Column:
    return kind(v, path).startswith("ARRAY")


def array_at(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


#: Closes the array that :func:`json_document` puts around a text; no text can hold it by chance.
_END = uuid.uuid4().hex


def json_document(spark: SparkSession, body: Column | str) -> Column:
    """The text as VARIANT when the whole of it is one JSON document, else NULL.

    Spark's parser stops after the first document, so the text is read as the
    first of an array's two elements: whatever follows the document then breaks
    the array or moves its end. An object that repeats a key keeps the last
    value. Spark takes that from a session setting when a plan is analysed and
    again when it is copied, so it is switched on for the session and stays on.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(body) if isinstance(body, str) else body
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))

    def whole(pair: Column) -> Column:
        return F.when(F.try_variant_get(pair, "$[1]", "string") == _END, node(pair, "$[0]"))

    # Named in a lambda, the parsed text is used twice but parsed once.
    return F.transform(F.array(wrapped), whole)[0]
