"""CSV files whose headers differ: read by column name, with incomplete files and unreadable rows set aside."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.nulls import token_to_null
from cadenza.sources.csv import READ_OPTIONS

FILE = "source_file"


@dataclass
class Intake:
    """rows: typed and complete; rejected_files: (source_file, missing); unreadable_rows: as text, with the names of bad columns."""

    rows: DataFrame
    rejected_files: DataFrame
    unreadable_rows: DataFrame


def headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The column names of every CSV file below the folder; an empty file has none."""
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder)
    first = (
        lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), "value")
        .where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    )
    found = {r["file"]: next(csv.reader([r["header"].lstrip("﻿")]), []) for r in first.collect()}
    return {(file := name.replace(":///", ":/", 1)): found.get(file, []) for name in lines.inputFiles()}  # as file_path has it


def _as_text(spark: SparkSession, files: list[str], names: list[str], wanted: list[str]) -> DataFrame:
    """The wanted columns of files that share one header."""
    places = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(names))])
    rows = spark.read.options(**READ_OPTIONS | {"enforceSchema": "true"}).schema(places).csv(files)
    return rows.select(F.col("_metadata.file_path").alias(FILE), *(F.col(f"c{names.index(c)}").alias(c) for c in wanted))


def read_by_header(spark: SparkSession, folder: str, schema: T.StructType, parsers: Mapping[str, Column] | None = None) -> Intake:
    """Read all CSV files below a folder, whatever the order of their columns.

    A file that lacks a column of `schema` is rejected whole; columns beyond it are ignored, and of
    two columns with one name the first counts.  Null tokens become null.  Cells are cast to the
    schema's types, or parsed by `parsers` (expressions over the text column, null if unreadable); a
    row with a cell that can't be read is set aside.  Repeated rows stay.  No file at all is an error.
    """
    try:
        found = headers(spark, folder)
    except AnalysisException as error:
        raise ValueError(f"no CSV files in {folder}") from error
    if not found:
        raise ValueError(f"no CSV files in {folder}")
    wanted, groups, rejected = schema.names, defaultdict(list), []
    for file, names in sorted(found.items()):
        if missing := [c for c in wanted if c not in names]:
            rejected.append((file, missing))
        else:
            groups[tuple(names)].append(file)
    empty = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in (FILE, *wanted)]))
    text = reduce(DataFrame.union, [_as_text(spark, files, list(names), wanted) for names, files in groups.items()], empty)
    text = text.withColumns({c: token_to_null(F.col(c)) for c in wanted})
    value = {f.name: (parsers or {}).get(f.name, F.col(f.name).try_cast(f.dataType)) for f in schema}
    bad = F.array_compact(F.array(*(F.when(F.col(c).isNotNull() & value[c].isNull(), c) for c in wanted)))
    return Intake(
        rows=text.where(F.size(bad) == 0).select(*(value[c].alias(c) for c in wanted)),
        rejected_files=spark.createDataFrame(rejected, f"{FILE} string, missing array<string>"),
        unreadable_rows=text.select("*", bad.alias("unreadable")).where(F.size("unreadable") > 0),
    )
