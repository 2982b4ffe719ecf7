"""Quality rules on repetition, by suffix arrays over the words of a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import BLANKS, let, whole, words

#: A text needs so many words; at most this percentage of them may lie in repeats, of so many words each.
MIN_WORDS, MAX_REPEATED, REPEAT = 10, 20, 5
#: No single repeat may be longer than this, in words.
LONGEST = 200
NO_SYMBOLS = "[^#*$%&|<>]+"
#: Lengths, in words, at which prefixes of suffixes are compared; together they reach beyond LONGEST.
STEPS = [1 << k for k in range(LONGEST.bit_length())]


def _prefixes(w: Column) -> Column:
    """For each of STEPS an array with a hash for each word: of so many words from there on, or up to the end."""
    first = F.transform(w, lambda x: F.xxhash64(x))
    double = lambda last, step: F.transform(last, lambda x, i: F.xxhash64(x, F.get(last, i + step)))
    return F.aggregate(
        F.array(*map(F.lit, STEPS[:-1])), F.array(first), lambda done, step: F.concat(done, F.array(let(F.element_at(done, -1), lambda last: double(last, step))))
    )


def _common(prefixes: Column, a: Column, b: Column) -> Column:
    """How many words the suffixes from a and b on share, up to sum(STEPS)."""
    longer = lambda n, k: n + F.when(F.get(F.get(prefixes, k), a + n) == F.get(F.get(prefixes, k), b + n), F.get(F.array(*map(F.lit, STEPS)), k)).otherwise(0)
    return F.aggregate(F.array(*map(F.lit, reversed(range(len(STEPS))))), F.lit(0), longer)


def suffix_array(w: Column, places: Column) -> Column:
    """(at, common): the suffixes of `w` that begin at `places`, in order, and how many words each shares with the one before.

    Words are ordered by hash.  Shared words are counted up to sum(STEPS), and suffixes that share
    more are in any order.
    """

    def ordered(prefixes: Column) -> Column:
        word = lambda i: F.coalesce(F.get(F.get(prefixes, F.lit(0)), i), F.lit(-(1 << 63)))
        compare = lambda a, b: let(_common(prefixes, a, b), lambda n: let(
            F.struct(word(a + n).alias("a"), word(b + n).alias("b")), lambda x: F.when(x["a"] < x["b"], -1).when(x["a"] > x["b"], 1).otherwise(0)))
        return let(F.array_sort(places, compare), lambda order: F.transform(
            order, lambda a, k: F.struct(a.alias("at"), _common(prefixes, a, F.get(order, k - 1)).alias("common"))))

    return let(_prefixes(w), ordered)


def _repeats(w: Column, windows: Column) -> Column:
    """(covered, longest): how many words lie in repeats, and the length of the longest one."""
    keyed = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("key"), i.alias("at"))))
    again = let(keyed, lambda s: F.filter(s, lambda x, k: F.coalesce(x["key"] == F.get(s, k - 1)["key"], F.lit(False)) | F.coalesce(x["key"] == F.get(s, k + 1)["key"], F.lit(False))))

    def united(suffixes: Column) -> Column:
        end = lambda x, k: x["at"] + F.greatest(x["common"], F.get(suffixes, k + 1)["common"])
        spans = F.array_sort(F.transform(suffixes, lambda x, k: F.struct(x["at"].alias("at"), end(x, k).alias("end"))))
        add = lambda done, x: F.struct(
            F.greatest(done["end"], x["end"]).alias("end"),
            (done["covered"] + F.greatest(F.lit(0), x["end"] - F.greatest(done["end"], x["at"]))).alias("covered"),
        )
        covered = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")), add, lambda done: done["covered"])
        return F.struct(covered.alias("covered"), F.array_max(F.transform(suffixes, lambda x: x["common"])).alias("longest"))

    return let(suffix_array(w, F.transform(again, lambda x: x["at"])), united)


def repetition(text: Column) -> Column:
    """Measures of a text: a struct of words, their characters, symbols, repeated lines, repeated words and the longest repeat.

    A repeat has at least REPEAT words and is found twice or more in the text; its places may
    overlap.  The longest one is measured up to sum(STEPS) words.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    again = F.when(text.contains("\n"), let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).otherwise(0)

    def measured(w: Column) -> Column:
        window = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(REPEAT)))
        windows = F.when(F.size(w) > REPEAT, F.transform(F.sequence(F.lit(0), F.size(w) - REPEAT), window)).otherwise(F.array().cast("array<bigint>"))
        none = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("longest"))
        # only a text in which some window comes twice needs a suffix array
        found = let(windows, lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), _repeats(w, x)).otherwise(none))
        return let(found, lambda r: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
            again.cast("long").alias("n_dup_lines"),
            r["covered"].cast("long").alias("n_repeat_words"),
            r["longest"].cast("long").alias("longest_repeat"),
        ))

    return let(words(text), measured)


def judged(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the column `rules`: the measures of `repetition`, base_failed and kept.

    A text fails if it has too few words or too large a part of them in repeats, and is not kept
    if it fails or has one very long repeat.  A null text counts as empty and fails.  Each row is
    judged by itself; all columns stay as they are (but one named `rules`).
    """

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])
        return m.withField("base_failed", failed).withField("kept", ~failed & (m["longest_repeat"] <= LONGEST))

    return docs.withColumn("rules", let(repetition(whole(text_col)), verdict))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs).select("doc_id", "rules.*")
