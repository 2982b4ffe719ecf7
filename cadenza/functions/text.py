"""Text expressions: lower-casing whole tables, normalising join keys, splitting lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character Python's str.strip() removes: Unicode White_Space plus the four
# information separators U+001C..U+001F.
EDGE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in order (booleans and numbers are not text)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space of every Unicode kind."""
    return F.btrim(col, F.lit(EDGE_SPACE))


def normalize_key(col: Column) -> Column:
    """Join key form: lower-cased, edge white space removed; inner spaces stay."""
    return strip_edges(F.lower(col))


def lowercase_text(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Lower-case every text column, identifiers included unless excluded."""
    skip = set(exclude)
    exprs = {c: F.lower(F.col(f"`{c}`")) for c in text_columns(df) if c not in skip}
    return df.withColumns(exprs) if exprs else df


def split_tokens(col: Column, sep: str = ",", trim: bool = False) -> Column:
    """Split on a literal separator, keeping empty pieces; optionally trim each piece."""
    parts = F.split(col, _regex_literal(sep), -1)
    return F.transform(parts, lambda p: F.trim(p)) if trim else parts


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)
