"""Secrets in texts: known formats, and random strings that a token vocabulary compresses badly."""

from __future__ import annotations

import base64
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import spans
from cadenza.llm.merges import LONGEST_RUN, merged
from cadenza.llm.text import whole
from cadenza.llm.tokens import tokenizer_file
from cadenza.session import checkpointed

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS, HEX = r"AKIA[A-Z0-9]{16,}", r"[0-9a-f]{24,}"
#: Strings that may be random: long and without blanks. Marks alone are drawn lines.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Identifiers and digests that are no secrets: UUIDs, and what follows the name of a digest or revision.
IDENTIFIER = r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
DIGEST_NAMED = r"(?i)(?:sha-?[0-9]*|md5|digest|checksum|etag|commit|revision|integrity)[^A-Za-z0-9]{0,4}$"
CONTEXT = 16
#: Random strings have fewer characters for each token; words and names have more.
CHARS_PER_TOKEN = 2.2
#: How byte-pair vocabularies split text without blanks before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"


def by_start(found: Column) -> Column:
    """Spans by start, then kind."""
    order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.transform(order, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def known_spans(text: Column) -> Column:
    """Spans in known formats, by start, then kind."""
    assigned = F.filter(spans.matches(text, ASSIGN), lambda m: F.char_length(F.regexp_extract(m["value"], ASSIGN, 1)) >= 6)
    return by_start(F.concat(spans.of_kind(assigned, 0), spans.of_kind(spans.matches(text, ACCESS), 1), spans.of_kind(spans.matches(text, HEX), 2)))


def candidates(text: Column, known: Column) -> Column:
    """Strings (start, end, value) that may be random, apart from known spans, digests and identifiers."""

    def open_question(m: Column) -> Column:
        before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
        return m["value"].rlike("[A-Za-z0-9]") & ~m["value"].rlike(IDENTIFIER) & ~before.rlike(DIGEST_NAMED) & ~F.exists(known, lambda s: spans.overlap(m, s))

    return F.filter(spans.matches(text, CANDIDATE), open_question)


def vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """(token, rank) of a rank file's plain-text tokens of two characters or more."""
    rows = [(base64.b64decode(token), int(rank)) for token, rank in map(str.split, Path(path).read_text().splitlines())]
    return spark.createDataFrame([(t.decode(), r) for t, r in rows if t.isascii() and 1 < len(t) <= LONGEST_RUN], "token string, rank int")


def token_counts(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """(value, tokens): how many byte-pair tokens each distinct ASCII string without blanks has.

    Strings are split into runs of letters, digits and marks, and runs of over LONGEST_RUN
    characters into parts; each distinct run is merged once.
    """
    cut = lambda run: F.regexp_extract_all(run, F.lit(f".{{1,{LONGEST_RUN}}}"), F.lit(0))
    parted = values.select("value", F.explode(F.flatten(F.transform(F.regexp_extract_all("value", F.lit(SPLIT), F.lit(0)), cut))).alias("run"))
    counted = merged(parted.select("run").distinct(), ranks.withColumn("id", F.col("rank"))).select("run", F.size("parts").alias("tokens"))
    return parted.join(counted, "run").groupBy("value").agg(F.sum("tokens").alias("tokens"))


def find_secrets(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, known, secrets) for every row of `docs`: spans (kind, start, end) by start, then kind.

    known holds spans in known formats; secrets adds strings with so few characters for each token
    that they must be random.  A null or empty text has none.  Rows that repeat an id each give
    one; other columns are ignored.
    """
    text = F.col("text")
    looked = checkpointed(  # the texts are searched once
        docs.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text"))
        .withColumn("known", known_spans(text)).withColumn("open", candidates(text, F.col("known")))
        .select("doc_id", "known", "open", F.monotonically_increasing_id().alias("row"))
    )
    asked = looked.where(F.size("open") > 0).select("row", F.explode("open").alias("m")).select("row", "m.*")
    counts = token_counts(asked.select("value").distinct(), vocabulary(docs.sparkSession, ranks_file))
    random = (
        asked.join(counts.where(F.length("value") < CHARS_PER_TOKEN * F.col("tokens")), "value")
        .groupBy("row").agg(F.collect_list(F.struct(F.lit(3).alias("kind"), "start", "end")).alias("random"))
    )
    every = F.when(F.col("random").isNull(), F.col("known")).otherwise(by_start(F.concat("known", F.coalesce("random", spans.no_spans()))))
    return looked.join(random, "row", "left").select("doc_id", "known", every.alias("secrets"))


def secret_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.select(
        "doc_id", *(spans.count_kind(F.col("known"), k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(spans.as_text(F.col("known"), KINDS), 256).alias("base_sha256"), spans.as_text(F.col("secrets"), KINDS).alias("spans"),
    )
