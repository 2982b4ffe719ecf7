"""Groups spelling variants: each word with the far more frequent word that is one letter away."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpointed

#: Words count from so many letters and occurrences on; a form is so many times as frequent as its variant.
MIN_LETTERS, MIN_COUNT, TIMES = 7, 2, 10
#: Letters whose counts order the trie, level by level; all other letters share the last level.
GROUPS = ("e", "t", "o", "i", "n", "a", "s", "r", "h", "l", "d", "c", "u", "m", "p", "g", "bfvw")
#: Most words in one subtree and in one leaf, and most (word, node) pairs or letters looked at in one step.
TREE_SIZE, LEAF_SIZE, STEP = 1 << 15, 16, 1 << 19

LEVEL = np.full(256, len(GROUPS), np.uint8)
for _level, _letters in enumerate(GROUPS):
    LEVEL[list(_letters.encode())] = _level


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n): how often each word occurs, A-Z in lower case.  Words are runs of A-Z, a-z and U+00C0 to U+00FF."""
    run = re.compile(rf"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0).cast(pa.binary()):
                counts.update(run.findall((text.as_py() or b"").lower().decode()))  # of bytes: only A-Z
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """Words as one array of letters, one byte each."""

    def __init__(self, words: list[str]) -> None:
        coded = [w.encode("latin-1") for w in words]
        self.all = np.frombuffer(b"".join(coded), np.uint8)
        self.sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def halves(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each word's first and last `size` letters."""
        powers = np.cumprod(np.full(self.sizes.max(initial=1), 0x9E3779B97F4A7C15, np.uint64))
        at = np.arange(len(self.all)) - np.repeat(self.starts, self.sizes)
        from_end = np.repeat(self.sizes, self.sizes) - 1 - at
        ends = self.starts + self.sizes
        heads, tails = (np.r_[np.uint64(0), np.cumsum((self.all + np.uint64(1)) * powers[k])] for k in (at, from_end))
        return heads[self.starts + size] - heads[self.starts], tails[ends] - tails[ends - size]

    def counts(self) -> np.ndarray:
        """How many letters of each level a word has, one row a word."""
        levels = len(GROUPS) + 1
        place = np.repeat(np.arange(len(self.sizes)) * levels, self.sizes) + LEVEL[self.all]
        return np.bincount(place, minlength=len(self.sizes) * levels).reshape(-1, levels)


def one_edit(a: Letters, i: np.ndarray, b: Letters, j: np.ndarray) -> np.ndarray:
    """Whether words i of `a` become words j of `b` by one letter replaced or inserted; j has as many letters or one more."""
    size, more = a.sizes[i], b.sizes[j] - a.sizes[i]
    ends = np.cumsum(size)
    firsts = ends - size
    at = np.arange(size.sum()) - np.repeat(firsts, size)
    mine = a.all[np.repeat(a.starts[i], size) + at]
    other = np.repeat(b.starts[j], size) + at
    differs = mine != b.all[other]
    same_head = np.minimum.reduceat(np.where(differs, at, np.repeat(size, size)), firsts)
    shifted = mine != b.all[other + np.repeat(more, size)]
    same_tail = size - 1 - np.maximum.reduceat(np.where(shifted, at, -1), firsts)
    return np.where(more == 1, same_head + same_tail >= size, (same_head < size) & (same_head + same_tail == size - 1))


class Trie:
    """Equally long words in a trie whose levels are the counts of successive letter groups.

    A node with few words is a leaf.
    """

    def __init__(self, words: np.ndarray, n: np.ndarray) -> None:
        self.letters = Letters(words.tolist())
        counts = self.letters.counts()
        self.base = int(counts.max()) + 3
        order = np.lexsort(counts.T[::-1])
        self.words, self.n, self.order, counts = words, n, order, counts[order]
        # one letter replaced or inserted leaves the first or the last half of the shorter word as it is
        sizes = self.letters.sizes
        self.heads, self.tails = map(np.stack, zip(self.letters.halves(sizes // 2), self.letters.halves((sizes - 1) // 2)))
        node = np.zeros(len(words), np.int64)
        self.levels = []
        for level in range(counts.shape[1]):
            keys, first, node = np.unique(node * self.base + counts[:, level] + 1, return_index=True, return_inverse=True)
            self.levels.append((keys, np.r_[first, len(words)]))

    def search(self, asked: Letters, longer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (asked word, word here) one edit apart; `longer` says whether words here have a letter more.

        Depth first: at each level a word follows its own count, or spends its surplus on one letter
        more or its deficit on one letter less.  What arrives at a leaf is compared letter by letter.
        """
        counts, halves = asked.counts(), asked.halves(asked.sizes // 2)
        begin, one = np.arange(len(counts)), np.ones(len(counts), np.int64)
        stack = [(0, begin, np.zeros_like(begin), one, one - longer)]
        while stack:
            level, word, node, more, less = stack.pop()
            if len(word) > STEP:
                stack += [(level, *(x[k : k + STEP] for x in (word, node, more, less))) for k in range(0, len(word), STEP)]
                continue
            (keys, first), found = self.levels[level], []
            for change, may in ((0, None), (1, more > 0), (-1, less > 0)):
                own = slice(None) if may is None else np.flatnonzero(may)
                key = node[own] * self.base + np.minimum(counts[word[own], level] + change, self.base - 2) + 1
                child = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                there = np.flatnonzero(keys[child] == key)
                found.append((word[own][there], child[there], more[own][there] - (change == 1), less[own][there] - (change == -1)))
            word, node, more, less = map(np.concatenate, zip(*found))
            leaf = (first[node + 1] - first[node] <= LEAF_SIZE) | (level + 1 == len(self.levels))
            yield from self._verified(asked, halves, longer, word[leaf], first[node[leaf]], first[node[leaf] + 1])
            if not leaf.all():
                stack.append((level + 1, *(x[~leaf] for x in (word, node, more, less))))

    def _verified(self, asked: Letters, halves: tuple, longer: np.ndarray, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = high - low
        for part in np.split(np.arange(len(word)), np.flatnonzero(np.diff(np.cumsum(sizes) // STEP)) + 1):
            i = np.repeat(word[part], sizes[part])
            step = np.arange(len(i)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
            j = self.order[np.repeat(low[part], sizes[part]) + step]
            half = longer[i].astype(np.int64)
            likely = (halves[0][i] == self.heads[half, j]) | (halves[1][i] == self.tails[half, j])
            i, j = i[likely], j[likely]
            for some in np.split(np.arange(len(i)), np.flatnonzero(np.diff(np.cumsum(asked.sizes[i]) // STEP)) + 1):
                if len(some):
                    near = one_edit(asked, i[some], self.letters, j[some])
                    yield i[some][near], j[some][near]


def _searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, near, near_n) from rows sorted by tree, with the words planted there before those that ask."""
    tree, planted, trie = None, [], None
    for batch in batches:
        for (name, asks), rows in batch.groupby(["tree", "asks"]):
            if name != tree:
                tree, planted, trie = name, [], None
            if not asks:
                planted.append(rows[["word", "n"]])
                continue
            if not planted:
                continue
            if trie is None:
                trie = Trie(*(np.concatenate([p[c].to_numpy() for p in planted]) for c in ("word", "n")))
            words, n, longer = rows["word"].to_numpy(), rows["n"].to_numpy(), rows["longer"].to_numpy(bool)
            alone = ~rows["own"].to_numpy(bool)  # two words of one cell ask for each other, others meet once
            for i, j in trie.search(Letters(words.tolist()), longer):
                back = alone[i]
                yield pd.DataFrame({
                    "word": np.concatenate([words[i], trie.words[j[back]]]), "near": np.concatenate([trie.words[j], words[i[back]]]),
                    "near_n": np.concatenate([trie.n[j], n[i[back]]]),
                })


def _cells(depth: int) -> Column:
    """Where a word asks: structs (cell, own, longer) for every cell that can hold a word one edit away.

    A cell is a node of the trie's first levels: the number of letters, then the counts of `depth`
    groups.  Of two cells of equally long words only the lesser asks the greater.
    """
    word = F.col("word")
    own = F.array(F.char_length(word), *(F.char_length(word) - F.char_length(F.translate(word, letters, "")) for letters in GROUPS[:depth]))
    changes = [c for c in product((-1, 0, 1), repeat=depth) if c.count(1) <= 1 and c.count(-1) <= 1]
    equal = [(0, *c) for c in changes if c >= (0,) * depth]
    more = [(1, *c) for c in changes if -1 not in c]
    target = lambda change: F.struct(
        F.zip_with(own, F.array(*map(F.lit, change)), lambda a, b: a + b).alias("cell"), F.lit(not any(change)).alias("own"), F.lit(change[0] == 1).alias("longer")
    )
    return F.array(*map(target, equal + more))


def near_words(words: DataFrame, tree_size: int = TREE_SIZE) -> DataFrame:
    """(word, near, near_n) for all words of `words` (word, n) that differ by one letter replaced, inserted or deleted.

    The first levels of the trie are dealt out: each task grows the subtree below one node and
    answers for it.  The more words, the more levels; a node that still holds too many words has
    several subtrees, each asked in turn.
    """
    depth = min(6, max(1, math.ceil(math.log(max(words.count(), 1) / tree_size, 4))))
    placed = words.select("word", "n", F.explode(_cells(depth)).alias("c")).select("word", "n", "c.*")
    crowded = placed.where("own").groupBy("cell").count().where(F.col("count") > tree_size).select("cell", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    placed = placed.join(F.broadcast(crowded), "cell", "left").withColumn("trees", F.coalesce("trees", F.lit(1)))  # one row for every tree_size words at most
    name = lambda part: F.concat_ws(",", F.col("cell").cast("array<string>"), part).alias("tree")
    rest = ["word", "n", "own", "longer"]
    planted = placed.where("own").select(name(F.pmod(F.xxhash64("word"), F.col("trees"))), F.lit(False).alias("asks"), *rest)
    asking = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("part")).select(name(F.col("part")), F.lit(True).alias("asks"), *rest)
    dealt = planted.unionByName(asking).repartition("tree").sortWithinPartitions("tree", "asks")
    return dealt.mapInPandas(_searched, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of `docs` with enough letters and occurrences.

    n_near words are one letter replaced, inserted or deleted away.  form is the most frequent of
    them (of equal ones the first in code-point order) if it is at least `times` as frequent, and
    form_n its number; both are null otherwise.  root is where forms of forms end, or the word itself.
    A null text has no words; repeated rows count as often as they come; other columns are ignored.
    """
    words = checkpointed(word_counts(docs, text_col, min_letters).where(F.col("n") >= min_count))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    form_n = -F.col("best.less")
    forms = checkpointed(
        words.join(best, "word", "left")
        .withColumn("form_n", F.when(form_n >= times * F.col("n"), form_n))
        .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
    roots, followed = forms.where("form is not null").select("word", F.col("form").alias("root")), 1
    most = words.agg(F.max("n")).first()[0] or 0
    while min_count * times ** (followed + 1) <= most:  # longer chains of forms can exist
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots, followed = checkpointed(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"))), 2 * followed
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
