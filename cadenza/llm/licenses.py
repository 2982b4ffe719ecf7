"""License statements in texts: exact phrases, and short notices with a few edits."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Word sequences that name a license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices in lower-case words, and the license that each states.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the mozilla public license": "mpl",
    "released under the mit license": "mit",
    "released under the bsd license": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under a creative commons attribution": "cc",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: One edit (a character put in, left out or changed) is allowed for so many characters of a notice.
CHARS_PER_EDIT = 15
#: Everything but digits, a-z and what is beyond ASCII separates words (after lower-casing).
BREAKS = bytes(b if b >= 0x80 or chr(b).isalnum() and not chr(b).isupper() else 0x20 for b in range(256))


def edits_allowed(notice: str) -> int:
    return len(notice) // CHARS_PER_EDIT


def seeds(notice: str) -> list[tuple[int, str]]:
    """(offset, piece): one piece more than edits are allowed, so that one piece at least stays whole."""
    n = edits_allowed(notice) + 1
    cuts = [len(notice) * k // n for k in range(n + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@cache
def _searcher() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    places: dict[str, list[tuple[str, int]]] = {}
    for notice in NOTICES:
        for offset, piece in seeds(notice):
            places.setdefault(piece, []).append((notice, offset))
    automaton = ahocorasick.Automaton()
    for piece, of in places.items():
        automaton.add_word(piece, (len(piece), of))
    automaton.make_automaton()
    patterns = {n: regex.compile(rf"(?e)\b(?:{n}){{e<={edits_allowed(n)}}}\b") for n in NOTICES}
    return automaton, patterns


def fuzzy_notices(text: str) -> list[tuple[str, int, int, int]]:
    """(label, start, end, edits) of each notice in lower-case words joined by spaces.

    Where notices overlap, those with the fewest edits for their length stay.
    """
    automaton, patterns = _searcher()
    windows: dict[str, list[list[int]]] = {}
    for last, (length, of) in automaton.iter(text):
        for notice, offset in of:
            slack = edits_allowed(notice)
            start = last + 1 - length - offset
            low, high = max(0, start - slack - 1), start + len(notice) + slack + 1
            own = windows.setdefault(notice, [])
            if own and low <= own[-1][1]:
                own[-1] = [min(low, own[-1][0]), max(high, own[-1][1])]
            else:
                own.append([low, high])
    found = []
    for notice, own in windows.items():
        for low, high in own:
            for m in patterns[notice].finditer(text, low, high):
                found.append((sum(m.fuzzy_counts) / len(notice), -len(notice), m.start(), m.end(), sum(m.fuzzy_counts), NOTICES[notice]))
    kept: list[tuple[int, int, int, str]] = []  # apart and in order, so only neighbours can overlap a new one
    for *_, start, end, edits, label in sorted(found):
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
            kept.insert(at, (start, end, edits, label))
    return [(label, start, end, edits) for start, end, edits, label in kept]


def scan(text: str | None) -> dict:
    """What one text states: its number of words, its phrases and its notices, placed by word."""
    words = (text or "").encode("utf-8", "replace").lower().translate(BREAKS).split(b" ")
    words = [w for w in words if w]
    joined = b" " + b" ".join(words) + b" "
    starts = list(accumulate((len(w) + 1 for w in words), initial=1))
    phrases = []
    for phrase, label in PHRASES.items():
        key = f" {phrase} ".encode()
        at = joined.find(key)
        while at >= 0:
            phrases.append((label, bisect_left(starts, at + 1)))
            at = joined.find(key, at + 1)
    plain = joined.decode("utf-8", "replace")
    ends = list(accumulate((len(w) + 1 for w in plain[1:-1].split(" ")), initial=0)) if len(plain) < len(joined) else [k - 1 for k in starts]
    word_at = lambda place: bisect_left(ends, place) - 1
    notices = [
        (label, word_at(start), word_at(end), edits, 1 - edits / max(1, end - start))
        for label, start, end, edits in fuzzy_notices(plain)
    ]
    return {"n_words": len(words), "phrases": sorted(phrases, key=lambda p: p[1]), "notices": notices}


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, phrases, notices) for every row of `docs`.

    phrases: (label, word) for each place where the words of PHRASES stand, words counted from 0.
    notices: (label, first, last, edits, likeness) for each notice found with few edits, by its
    first and last word.  A null text counts as empty and states nothing.  Repeated rows each give
    one; other columns are ignored.
    """
    schema = (
        "doc_id long, n_words long, phrases array<struct<label: string, word: long>>, "
        "notices array<struct<label: string, first: long, last: long, edits: long, likeness: double>>"
    )

    def look(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = pd.DataFrame([scan(t) for t in part["text"]], columns=["n_words", "phrases", "notices"])
            names = {"phrases": ("label", "word"), "notices": ("label", "first", "last", "edits", "likeness")}
            for column, fields in names.items():
                found[column] = [[dict(zip(fields, x)) for x in row] for row in found[column]]
            yield found.assign(doc_id=part["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))[["doc_id", "n_words", "phrases", "notices"]]

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(look, schema)


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: how many phrases it holds, where, and every license it states."""
    found = license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "notices.label").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"),
        "notices",
    )
