"""Texts that differ by one character, found with joins on what is left after a deletion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _left_out(text: Column, mark: Column | None = None) -> Column:
    """A hash for each character of the text: of what stays without it, and of its place unless a mark is given."""
    rest = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(i if mark is None else mark, rest(i)))


def one_edit_pairs(left: DataFrame, right: DataFrame, left_text: str, right_text: str, within: Sequence[str] = ()) -> DataFrame:
    """Every pair of a row of `left` and one of `right` whose texts differ by one character replaced, inserted or deleted.

    Pairs agree in the columns `within`, which both sides have.  Characters are Unicode code points,
    and swapping two is no single edit.  All columns of both sides stay; apart from `within`, their
    names must differ.  Rows should be distinct: a repeated one gives its pairs once.  A null text
    has no partner.

    Two texts differ by a replacement if they are equal without the character at one place, and by
    an insertion if the longer one without some character is the shorter.  Both are joins on equal
    hashes, so texts are never compared all with all; the distance is then checked.
    """
    shorter, longer = F.lit(-1), F.lit(-2)  # marks of whole texts; places count from 1
    whole = lambda text, mark: F.array(F.xxhash64(mark, text))
    l, r = F.col(left_text), F.col(right_text)
    own = F.array_distinct(F.concat(_left_out(l), whole(l, shorter), _left_out(l, longer)))
    other = F.array_distinct(F.concat(_left_out(r), _left_out(r, shorter), whole(r, longer)))
    keyed = left.where(l.isNotNull()).select("*", F.explode(own).alias("_edit"))
    met = keyed.join(right.where(r.isNotNull()).select("*", F.explode(other).alias("_edit")), [*within, "_edit"])
    return met.where((l != r) & (F.levenshtein(l, r, 1) == 1)).drop("_edit").distinct()
