"""JSON helpers for landed API responses: validity tests and field extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_json_object(body: Column) -> Column:
    """True when the text parses as one JSON object (an array, scalar, broken text or an object
    with more text behind it is not)."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))


def names_of(array: Column, field: str) -> Column:
    """The given field of each element of an array of structs, in document order."""
    return F.transform(array, lambda e: e.getField(field))


def joined_names(array: Column, field: str, sep: str = ", ") -> Column:
    """The element fields joined by sep, duplicates kept; '' for an absent, null or empty array."""
    return F.coalesce(F.array_join(names_of(array, field), sep), F.lit(""))


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


# Search page body: {"created", "count", "offset", "artists": [{"id", "type", "score", "name",
# "sort-name", "country"}]}; only the artist list is read.
SEARCH_BODY_SCHEMA = T.StructType([
    T.StructField("artists", T.ArrayType(T.StructType([
        _s("id"), _s("type"), T.StructField("score", T.IntegerType()), _s("name"),
        _s("sort-name"), _s("country"),
    ]))),
])

# Artist detail body; every leaf that is used is text.
DETAIL_BODY_SCHEMA = T.StructType([
    _s("id"), _s("name"), _s("sort-name"), _s("type"), _s("country"),
    T.StructField("begin-area", T.StructType([_s("name")])),
    T.StructField("life-span", T.StructType([_s("begin"), _s("end")])),
    T.StructField("genres", T.ArrayType(T.StructType([_s("name")]))),
    T.StructField("tags", T.ArrayType(T.StructType([_s("name")]))),
    T.StructField("release-groups", T.ArrayType(T.StructType([_s("title")]))),
])


def parse_search_body(body: Column) -> Column:
    return F.from_json(body, SEARCH_BODY_SCHEMA)


def parse_detail_body(body: Column) -> Column:
    return F.from_json(body, DETAIL_BODY_SCHEMA)
