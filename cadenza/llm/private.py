"""Personal data in texts: strict formats, and looser ones that boosted trees judge by form and context."""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import spans, trees
from cadenza.llm.text import let, unused, whole

KINDS = ("email", "ip", "card", "phone")
#: Strict formats.  Possessive quantifiers keep long runs from taking quadratic time or a deep stack.
STRICT = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    r"[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    r"[0-9](?:[ -]?[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
#: Looser formats, which propose more than is personal.
LOOSE = (
    r"[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)++",
    r"(?<![0-9.])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]|\(dot\)) ?[0-9]{1,3}){3}(?![0-9])",
    r"(?<![0-9])[0-9]{4}(?:[ ._/-]{1,3}[0-9]{4}){3}(?![0-9])",
    r"(?<![0-9])\(?[0-9]{2,4}\)?[ ./-]{1,3}[0-9]{3,4}[ ./-]{1,2}[0-9]{3,4}(?![0-9])",
)
#: What a text holds if a pattern for addresses can match at all.
ADDRESS_SIGN = ("@", "(at)", "[at]")
#: Words shortly before a span that speak for and against personal data.
FOR = r"(?i)(?:call|phone|tel|fax|mobile|dial|reach|contact|mail|write|address|card|visa|credit|paid|server|host|ip|from)[^A-Za-z0-9]*(?:\w+[^A-Za-z0-9]*)?$"
AGAINST = r"(?i)(?:version|release|order|invoice|isbn|issn|ref|page|section|chapter|total|sum|date|since|until|serial|part|model|id|no)[^A-Za-z0-9]*$|[$€£#§]\s*$"
CONTEXT = 24
FEATURES = ("kind", "digits", "size", "longest", "shortest", "bracket", "checksum", "octets", "speaks_for", "speaks_against", "glued")
#: Made-up examples that train the trees, and the precision that each kind's threshold must reach on held-out ones.
EXAMPLES, PRECISION = 3000, 0.97


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """The digits pass the check that card numbers carry."""
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: let(F.try_to_number(c, F.lit("9")).cast("int"), lambda d: F.when(i % 2 == 1, double(d)).otherwise(d)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def octets(value: Column) -> Column:
    """Every number in the value is at most 255."""
    return F.forall(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), lambda n: F.regexp_replace(n, "^0+(?=.)", "").rlike(r"^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def strict_spans(text: Column) -> Column:
    """All spans in strict formats, by kind, then start.  Matches of one kind never overlap."""
    n = lambda m: F.char_length(digits_of(m["value"]))
    valid = (
        lambda m: F.lit(True),
        lambda m: octets(m["value"]),
        lambda m: n(m).between(13, 19) & luhn(digits_of(m["value"])),
        lambda m: n(m).between(9, 15),
    )
    found = [spans.of_kind(F.filter(spans.matches(text, p), ok), k) for k, (p, ok) in enumerate(zip(STRICT, valid))]
    found[0] = F.when(text.contains("@"), found[0]).otherwise(spans.no_spans())
    return F.concat(*found)


def candidates(text: Column) -> Column:
    """Spans that looser formats propose, with FEATURES of each; they may overlap."""

    def described(kind: int):
        def of(m: Column) -> Column:
            before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
            sizes = F.transform(F.regexp_extract_all(m["value"], F.lit("[0-9]+"), F.lit(0)), F.char_length)
            number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
            values = (
                F.lit(float(kind)), number(F.char_length(digits_of(m["value"]))), number(F.char_length(m["value"])),
                number(F.array_max(sizes)), number(F.array_min(sizes)), number(m["value"].rlike(r"[(\[]")), number(luhn(digits_of(m["value"]))),
                number(octets(m["value"])), number(before.rlike(FOR)), number(before.rlike(AGAINST)),
                number(before.rlike("[A-Za-z0-9.,/-]$") | F.substring(text, m["end"] + 1, F.lit(1)).rlike("[A-Za-z0-9/]")),
            )
            return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), *(v.alias(f) for f, v in zip(FEATURES[1:], values[1:])))

        return of

    none = spans.no_spans("".join(f", {f}: double" for f in FEATURES[1:]))
    found = [F.transform(spans.matches(text, p), described(k)) for k, p in enumerate(LOOSE)]
    found[0] = F.when(reduce(Column.__or__, (text.contains(s) for s in ADDRESS_SIGN)), found[0]).otherwise(none)
    return F.concat(*found)


def examples(seed: int = 11, count: int = EXAMPLES) -> list[tuple[str, int]]:
    """Made-up sentences, each around one span that is personal data (1) or only looks like it (0)."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(3, 9)))

    def card() -> str:
        body = digits(15)
        total = sum(d if k % 2 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(map(int, body)))
        return body + str(-total % 10)

    in_fours = lambda s, by: by.join(s[i : i + 4] for i in range(0, 16, 4))
    phone = lambda: rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)}.{digits(3)}.{digits(4)}", f"0{digits(3)} {digits(3)} {digits(4)}"])
    address = lambda: f"{word()}{rng.choice([' (at) ', '[at]', ' [at] ', '(at)'])}{word()}{rng.choice(['.', ' (dot) ', '[dot]'])}{rng.choice(['com', 'org', 'net'])}"
    network = lambda top: rng.choice(["[.]", "(.)", "[dot]", " [dot] ", "(dot)"]).join(str(rng.randrange(top)) for _ in range(4))
    personal = (
        lambda: f"{rng.choice(['call', 'phone', 'tel:', 'mobile', 'fax', 'contact us:', 'reach me at'])} {phone()}",
        lambda: f"{rng.choice(['mail', 'write to', 'contact', word()])} {address()}",
        lambda: f"{rng.choice(['card', 'credit card', 'paid by visa', 'my card:'])} {in_fours(card(), rng.choice(['.', '_', ' - ', '/']))}",
        lambda: f"{rng.choice(['server', 'host', 'from ip', 'ip:', word(), word()])} {network(256)}",
    )
    other = (
        lambda: f"{rng.choice(['order', 'invoice', 'isbn', 'serial', 'part no.', 'ref', word(), word()])} {phone()}",
        lambda: f"{rng.choice(['section', 'total', 'version'])} {network(rng.choice([30, 999]))}",
        lambda: f"{rng.choice(['serial', 'model', 'id', word()])} {in_fours(digits(16), rng.choice(['.', '_', ' - ', '/']))}",
        lambda: f"{rng.choice(['since', 'date', word()])} {digits(4)}-{digits(3)}-{digits(3)}",
    )
    rows = []
    for k in range(count):
        label = k % 2
        rows.append((f"{word()} {word()} {rng.choice(personal if label else other)()}{rng.choice([' ', '. ', ', '])}{word()}", label))
    return rows


class SpanJudge:
    """Boosted trees over candidates, with a threshold for each kind."""

    def __init__(self, spark: SparkSession) -> None:
        text = F.col("text")
        rows = (
            spark.createDataFrame(examples(), "text string, label int").coalesce(1)
            .select("label", "text", F.explode(candidates(text)).alias("c")).select("label", "text", "c.*")
        ).cache()
        held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
        self.model = trees.fit(rows.where(~held_out), FEATURES, "label")
        scored = rows.where(held_out).select("kind", "label", self.score(F.struct("*")).alias("score")).toPandas()
        rows.unpersist()
        self.thresholds = [self._least(scored[scored["kind"] == k]) for k in range(len(KINDS))]

    @staticmethod
    def _least(scored) -> float:
        """The least score from which on enough held-out candidates are personal; over 1 if there is none."""
        ranked = scored.groupby("score")["label"].agg(["sum", "count"]).sort_index(ascending=False).cumsum()
        good = ranked.index[ranked["sum"] >= PRECISION * ranked["count"]]
        return float(good.min()) - 1e-9 if len(good) else 2.0

    def score(self, c: Column) -> Column:
        return trees.probability(self.model, [c[f] for f in FEATURES])

    def choose(self, found: Column, kept: Column) -> Column:
        """The candidates to add to the spans in `kept`: over their threshold, and apart from those and from better ones."""
        least = F.array(*map(F.lit, self.thresholds))
        scored = F.transform(found, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), self.score(c).alias("score")))
        good = F.filter(scored, lambda c: (c["score"] >= F.get(least, c["kind"])) & ~F.exists(kept, lambda s: spans.overlap(c, s)))
        rank = lambda c: F.struct(-c["score"], c["start"], c["kind"])
        apart = let(good, lambda g: F.filter(g, lambda c: ~F.exists(g, lambda o: spans.overlap(c, o) & (rank(o) < rank(c)))))
        return F.transform(apart, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))


def find_private(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with strict and private: spans (kind, start, end) of personal data, by kind, then start.

    strict holds what has a strict format; private adds spans in looser formats that boosted trees
    take for personal data.  A null or empty text has none.  Rows are looked at one by one; other
    columns stay (but ones with these two names).
    """
    judge = SpanJudge(docs.sparkSession)
    text = whole(text_col)
    (name,) = unused(docs, "_found")
    found = let(text, lambda t: F.struct(strict_spans(t).alias("strict"), candidates(t).alias("loose")))
    every = F.when(F.size(f"{name}.loose") == 0, F.col(f"{name}.strict")).otherwise(
        F.array_sort(F.concat(f"{name}.strict", judge.choose(F.col(f"{name}.loose"), F.col(f"{name}.strict"))))
    )
    return docs.withColumn(name, found).withColumns({"strict": F.col(f"{name}.strict"), "private": every}).drop(name)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with [email], [ip], [card] or [phone] in place of personal data; null texts stay null."""
    rest = F.struct(F.lit(0).alias("none"), *(F.col(c).alias(f"c{k}") for k, c in enumerate(docs.columns) if c != text_col))
    found = find_private(docs.select(F.col(text_col).alias("text"), rest.alias("rest")))
    clean = spans.replaced(F.col("text"), F.col("private"), [f"[{k}]" for k in KINDS])
    return found.select(*((clean if c == text_col else F.col(f"rest.c{k}")).alias(c) for k, c in enumerate(docs.columns)))


def private_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_private(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", *(spans.count_kind(F.col("strict"), k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(spans.as_text(F.col("strict"), KINDS), 256).alias("base_sha256"), spans.as_text(F.col("private"), KINDS).alias("spans"),
    )
