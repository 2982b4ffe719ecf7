"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` over `value`, which is computed once however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The names for columns to add to `docs` for a while, longer by underscores where it has them already."""
    taken = {c.lower() for c in docs.columns}

    def free(name: str) -> str:
        return free(f"_{name}") if name.lower() in taken else name

    return [free(name) for name in names]


def whole(text: str | Column) -> Column:
    """The text; a missing one counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: what stands between blanks. None for a blank text."""
    return let(
        F.btrim(text, F.lit(BLANKS)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[ \t-\r]+")),
    )


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case; other letters keep theirs."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def hash_pair(value: Column) -> Column:
    """128 bits that stand for a value: two 64-bit hashes with different seeds."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))
