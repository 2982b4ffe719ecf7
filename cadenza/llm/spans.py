"""Places in a text as arrays of (kind, start, end), counted in characters from 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.llm.text import let

SPANS = "array<struct<kind: int, start: int, end: int>>"


def no_spans(more: str = "") -> Column:
    return F.array().cast(SPANS.replace("end: int", f"end: int{more}"))


def matches(text: Column, pattern: str) -> Column:
    """Every match of a Java pattern, leftmost first, as (start, end, value)."""

    def placed(x: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            start = done["end"] + F.char_length(F.get(x["between"], i))
            value = F.get(x["found"], i)
            end = start + F.char_length(value)
            one = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
            return F.struct(end.alias("end"), F.concat(done["all"], F.array(one)).alias("all"))

        begin = F.struct(F.lit(0).alias("end"), none.alias("all"))
        return F.aggregate(F.sequence(F.lit(0), F.size(x["found"]) - 1), begin, add, lambda done: done["all"])

    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    both = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), let(both, placed)).otherwise(none)


def of_kind(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def as_text(spans: Column, kinds: Sequence[str]) -> Column:
    """kind:start:end, comma-joined, in the order of the array."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column, marks: Sequence[str]) -> Column:
    """The text with a mark for each span's kind in its place; what overlaps an earlier span adds none."""
    names = F.array(*map(F.lit, marks))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.get(names, s["kind"])).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], between, mark).alias("out"))

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(in_order, begin, step, rest))
