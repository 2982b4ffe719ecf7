"""Document fingerprints: threshold-scaled sketches of word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import let, whole, words

#: Words in a shingle, the fraction of all hashes that a sketch retains, and how many it holds at least.
SHINGLE, FRACTION, LEAST = 5, 1 / 16, 64
HASHES = 1 << 32
BOUND = int(HASHES * FRACTION)


def sketch(text: Column, shingle: int = SHINGLE) -> Column:
    """The text's shingle hashes below a fixed bound, in order: an array of distinct 32-bit numbers.

    So long texts have long sketches, and what two texts share below the bound is the same in both.
    A text with fewer than LEAST such hashes keeps its LEAST smallest ones, or all.  A text of
    fewer words than a shingle is one shingle; one without words has an empty sketch.  Sketches
    merge: unite them and keep what the same rule keeps.
    """

    def of(w: Column) -> Column:
        hashed = lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(w, i + k) for k in range(shingle))), 32)
        last = F.greatest(F.size(w) - shingle, F.lit(0))
        every = F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), last), hashed))
        return let(F.sort_array(F.array_distinct(every)), lambda h: F.slice(h, 1, F.greatest(F.lit(LEAST), F.size(F.filter(h, lambda x: x < BOUND)))))

    return let(words(text), of)


def _complete_below(s: Column) -> Column:
    """The sketch holds all of its text's hashes below this."""
    return F.when(F.size(s) < LEAST, F.lit(HASHES)).otherwise(F.greatest(F.lit(BOUND), F.element_at(s, -1) + 1))


def containment(a: Column, b: Column) -> Column:
    """Share of a's shingles that b holds too, estimated from their sketches (0 to 1).

    Only hashes in the range that both sketches cover count, so the lengths of the texts may
    differ widely; with none of a's in that range the share is 0.  An empty sketch is contained in
    an empty one only.
    """

    def share(both: Column) -> Column:
        low = F.least(_complete_below(both["a"]), _complete_below(both["b"]))
        own = F.filter(both["a"], lambda x: x < low)
        return let(own, lambda o: F.coalesce(F.try_divide(F.size(F.array_intersect(o, both["b"])), F.size(o)), F.lit(0.0)))

    empty = (F.size(a) == 0) | (F.size(b) == 0)
    return F.when(empty, (F.size(a) == F.size(b)).cast("double")).otherwise(let(F.struct(a.alias("a"), b.alias("b")), share))


def as_text(s: Column) -> Column:
    """A sketch as hexadecimal text, eight digits for each hash."""
    return F.array_join(F.transform(s, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, sketch) for every row of `docs`; a null text counts as empty, other columns are ignored."""
    return docs.select(F.col(id_col).alias("doc_id"), sketch(whole(text_col)).alias("sketch"))
