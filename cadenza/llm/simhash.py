"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.llm.text import unused
from cadenza.session import checkpointed

BITS = 64
#: Most fingerprints in one tree, and most queries that one task puts to it at once.
TREE_SIZE = 4096
#: Most (query, tree node) pairs looked at in one step.
STEP = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles: a bit is 1 if set in over half of their hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: only A-Z, only ASCII blanks
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, STEP // 8):
        stop = min(count, start + STEP // 8)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(start, stop)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(doc_id, code) for every document: its fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), code(F.col(text_col)).alias("code"))


def _grow(codes: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees, one for each shard, grown level by level side by side.

    Returns the shards, their roots, and all edges: keys (parent * 65 + distance), sorted, and
    the child at the end of each.  Nodes are positions in `codes`.
    """
    shards, roots, place = np.unique(shard, return_index=True, return_inverse=True)
    at, rest = roots[place], np.arange(len(codes))
    keys, children = [], []
    while (inner := at != rest).any():
        at, rest = at[inner], rest[inner]
        edge = at * (BITS + 1) + np.bitwise_count(codes[at] ^ codes[rest])
        key, first, place = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(key)
        children.append(rest[first])
        at = rest[first][place]
    if not keys:
        return shards, roots, np.empty(0, np.int64), np.empty(0, np.int64)
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    return shards, roots, key[order], child[order]


def _matches(codes, queries, roots, keys, children, radius) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) within the radius; follows only edges that can lead to one."""
    stack = [(queries[i : i + STEP], roots[i : i + STEP]) for i in range(0, len(queries), STEP)]
    while stack:
        query, node = stack.pop()
        far = np.bitwise_count(codes[query] ^ codes[node]).astype(np.int64)
        near = far <= radius
        yield query[near], node[near]
        low = np.searchsorted(keys, node * (BITS + 1) + np.maximum(far - radius, 0))
        count = np.searchsorted(keys, node * (BITS + 1) + np.minimum(far + radius, BITS), "right") - low
        parts = np.split(np.arange(len(query)), np.flatnonzero(np.diff(np.cumsum(count) // STEP)) + 1)
        for part in parts:
            if total := int(count[part].sum()):
                own = np.repeat(part, count[part])
                step = np.arange(total) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
                stack.append((query[own], children[low[own] + step]))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining each a with its b: the least position of every group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(flat := label[label], label):
            label = flat


def shard_links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links (node, other) that join what lies within the radius inside each shard.

    rows: shard, code, planted, asks.  Planted codes make up the shard's tree; those that ask
    search it.  There are fewer links than rows; chains stand for the links between others.
    """
    codes = rows["code"].to_numpy(np.int64)
    unsigned, shard = codes.view(np.uint64), rows["shard"].to_numpy(np.int64)
    planted = np.flatnonzero(rows["planted"].to_numpy(bool))
    shards, roots, keys, children = _grow(unsigned[planted], shard[planted])
    label = np.arange(len(codes))
    asks = np.flatnonzero(rows["asks"].to_numpy(bool))
    asks = asks[np.isin(shard[asks], shards)]
    place = np.searchsorted(shards, shard[asks])
    # tree nodes are positions among the planted; all positions from here on are among those, then the rows
    both = np.concatenate([unsigned[planted], unsigned])
    for query, node in _matches(both, asks + len(planted), roots[place], keys, children, radius):
        label = _merge(label, query - len(planted), planted[node])
    linked = label != np.arange(len(codes))
    return pd.DataFrame({"node": codes[linked], "other": codes[label[linked]]})


def _whole_shards(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, sorted by shard, cut only between shards."""
    kept: list[pd.DataFrame] = []
    for part in parts:
        cut = int(np.searchsorted(part["shard"].to_numpy(), part["shard"].iloc[-1])) if len(part) else 0
        if cut:
            yield pd.concat([*kept, part.iloc[:cut]], ignore_index=True)
            kept = []
        elif kept and len(part) and kept[-1]["shard"].iloc[-1] != part["shard"].iloc[0]:
            yield pd.concat(kept, ignore_index=True)
            kept = []
        if len(part):
            kept.append(part.iloc[cut:])
    if kept:
        yield pd.concat(kept, ignore_index=True)


def code_links(codes: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links that connect all distinct codes (column code) at most `radius` bits apart.

    Codes that close agree in at least one of radius + 1 blocks of bits, so each code joins one
    bucket for each block.  A bucket's codes are dealt to trees of about `tree_size`; every tree
    meets the codes of every other one, each pair in a shard of its own, so a bucket that holds a
    large part of all codes becomes many tasks of bounded size.
    """
    width = -(-BITS // (radius + 1))
    blocks = [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("code", k * width).bitwiseAND((1 << width) - 1).alias("bits"))
        for k in range(-(-BITS // width))
    ] if width < BITS else [F.struct(F.lit(0).alias("block"), F.lit(0).cast("long").alias("bits"))]
    placed = codes.select("code", F.explode(F.array(*blocks)).alias("bucket"))
    large = (
        placed.groupBy("bucket").count().where(F.col("count") > tree_size)
        .select("bucket", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    )
    trees = F.coalesce("trees", F.lit(1))
    shards = (
        placed.join(large, "bucket", "left")
        .select("code", "bucket", trees.alias("trees"), F.pmod(F.xxhash64("code"), trees).cast("int").alias("home"))
        .select("code", "bucket", "home", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("met"))
        .select(
            F.xxhash64("bucket", F.least("home", "met"), F.greatest("home", "met")).alias("shard"), "code",
            (F.col("home") <= F.col("met")).alias("planted"), (F.col("home") >= F.col("met")).alias("asks"),
        )
    )

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_shards(parts):
            yield shard_links(rows, radius)

    return shards.repartition("shard").sortWithinPartitions("shard").mapInPandas(search, "node long, other long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): which documents are near-duplicates of each other.

    Fingerprints at most `radius` bits apart are linked; component_id is the least doc_id that a
    document reaches over links.  Every row of `docs` gives one row.  A null text counts as
    empty; texts without words have fingerprint zero and are linked like any other.  A text of
    fewer words than a shingle is one shingle.  Rows that repeat a doc_id are kept apart by their
    fingerprints; a null doc_id takes part, but never names a component unless it has no other.
    Other columns are ignored.
    """
    found = checkpointed(fingerprints(docs, id_col, text_col, shingle))  # the texts are read once
    codes = found.groupBy("code").agg(F.min("doc_id").alias("least"))
    roots = connected_components(code_links(codes.select("code"), radius)).withColumnsRenamed({"node": "code"})
    rooted = codes.join(roots, "code", "left").select("code", "least", F.coalesce("root", "code").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return found.join(named.select("code", "component_id"), "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without near-duplicates: of each group only the least id stays.

    Rows that share an id stay or go together.  A row with a null id stays if no document with an
    id is in its group.
    """
    (kept,) = unused(docs, "_kept")
    first = near_duplicates(docs, id_col, text_col).where("doc_id <=> component_id").select(F.col("doc_id").alias(kept)).distinct()
    return docs.join(first, F.col(id_col).eqNullSafe(F.col(kept)), "left_semi")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
