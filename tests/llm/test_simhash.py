import random
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from cadenza.llm import simhash
from cadenza.llm.components import connected_components


def plain_fingerprint(text):
    """The same fingerprint, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near_codes(rng, n):
    """Codes in tight groups, some of them chained, among others that are far from all."""
    centres = [rng.getrandbits(64) for _ in range(n // 20)]
    codes = {rng.getrandbits(64) for _ in range(n // 5)}
    while len(codes) < n:
        code = rng.choice(centres)
        for _ in range(rng.randrange(6)):
            code ^= 1 << rng.randrange(64)
        codes.add(code)
    return sorted(codes)


def test_groups_match_a_comparison_of_all_pairs(documents):
    rng = random.Random(5)
    base = [" ".join(rng.choices(["ab", "Cd", "éf", "gh", "ij\x0b", "kl\n", "mn"], k=n)) for n in (300, 400, 500, 40, 3, 2, 1)]
    texts = [None, "", " \n\t", "one", "ONE", "é", "É", *base, *base[:2]]
    for text in base[:3]:
        for k in range(12):
            words = text.split(" ")
            words[rng.randrange(len(words))] = f"new{k}"
            texts.append(" ".join(words))
    codes = [plain_fingerprint(t) for t in texts]
    close = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    roots = plain_roots(range(len(codes)), close)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, code in enumerate(codes):
        assert (found[i + 1].fingerprint, found[i + 1].component_id) == (f"{code:016x}", roots[i] + 1)
    assert len({roots[i] for i in range(len(codes))}) < len(codes) - 20


def test_links_connect_every_close_pair_also_when_buckets_span_many_trees(spark):
    codes = near_codes(random.Random(7), 1500)
    signed = [int(np.uint64(c).view(np.int64)) for c in codes]
    table = spark.createDataFrame([(c,) for c in signed], "code long")
    at = {c: i for i, c in enumerate(signed)}
    close = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    wanted = plain_roots(range(len(codes)), close)
    for size in (simhash.TREE_SIZE, 8):
        links = [(at[r.node], at[r.other]) for r in simhash.code_links(table, 3, tree_size=size).collect()]
        assert plain_roots(range(len(codes)), links) == wanted


def test_tree_search_in_small_steps_finds_the_same(monkeypatch):
    codes = np.array(near_codes(random.Random(9), 400), np.uint64).view(np.int64)
    rows = pd.DataFrame({"shard": np.arange(400) % 3, "code": codes, "planted": True, "asks": True})
    links = {tuple(r) for r in simhash.shard_links(rows, 3).to_numpy().tolist()}
    monkeypatch.setattr(simhash, "STEP", 5)
    assert {tuple(r) for r in simhash.shard_links(rows, 3).to_numpy().tolist()} == links


def test_repeated_and_null_ids_and_empty_tables(documents):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "quite another text here"), (None, "a b c d"), (None, "alone with no id")]
    found = sorted(map(tuple, simhash.near_duplicates(documents(rows)).select(F.coalesce("doc_id", F.lit(-1)), "component_id").collect()), key=str)
    assert found == [(-1, 1), (-1, None), (1, 1), (1, 1), (1, 1)]
    assert simhash.near_duplicates(documents([])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}
