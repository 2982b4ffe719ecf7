"""Prepares the documents table for training: judged, stripped of repeats, redacted and packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.lines import drop_shared_lines
from cadenza.llm.packing import pack_documents
from cadenza.llm.private import redact
from cadenza.llm.quality import judged
from cadenza.llm.simhash import keep_one_of_each_group
from cadenza.llm.tokens import tokenizer_file
from cadenza.session import new_run_id, work_path


def _apart(docs: DataFrame) -> DataFrame:
    """(doc_id, text, others): all other columns in one, so that their names meet no column that a stage adds."""
    others = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns)]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *(c for c, name in zip(others, docs.columns) if name not in ("doc_id", "text"))).alias("others"))


def _whole(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """`changed` with the columns of `docs` again, and n_chars as long as its texts now are."""
    length = F.char_length("text")
    new = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {c: length.cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"}
    return changed.select(*(new.get(c, F.col(f"others.c{k}")).alias(c) for k, c in enumerate(docs.columns)))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that are too short or repeat themselves too much."""
    return _whole(judged(_apart(docs)).where("rules.kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out lines that many documents share, but for one place."""
    return _whole(drop_shared_lines(_apart(docs)), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts marks in place of personal data."""
    return _whole(redact(_apart(docs)), docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("PII", redaction),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written before the next begins."""
    folder = work_path(spark, "corpus", new_run_id())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{k}")
        docs = spark.read.parquet(f"{folder}/stage-{k}")
    return docs
