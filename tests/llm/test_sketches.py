import random

import pytest
from pyspark.sql import functions as F

from cadenza.llm.sketches import as_text, containment, fingerprints, sketch


LONG = " ".join(map(str, range(30_000)))


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_containment_is_near_the_share_of_common_shingles(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    pairs = []
    for n in (3, 10, 60, 300, 5000):
        for share in (0, 0.3, 0.75, 1):
            a = text(n)
            pairs.append((a, " ".join(a.split()[: int(n * share)]) + " " + text(n * rng.choice([1, 4]))))
    table = spark.createDataFrame(pairs, "a string, b string").select("a", "b", containment(sketch(F.col("a")), sketch(F.col("b"))).alias("share"))
    for r in table.collect():
        a, b = shingles(r.a), shingles(r.b)
        assert r.share == pytest.approx(len(a & b) / len(a), abs=0 if len(a) < 30 and len(b) < 60 else 0.2)


def test_equal_texts_have_equal_fingerprints_and_blank_ones_none(documents):
    texts = [None, "", " \n", "one", "one", "a b c d e", "a b c d f", "same " * 500, "same " * 400, LONG, LONG]
    found = {r.doc_id: r.s for r in fingerprints(documents(texts)).select("doc_id", as_text(F.col("sketch")).alias("s")).collect()}
    assert found[1] == found[2] == found[3] == "" and found[4] == found[5] != "" and found[6] != found[7]
    assert found[8] == found[9] and len(found[8]) == 8  # one shingle, however often
    assert found[10] == found[11] and 0.8 < len(found[10]) / 8 / (30_000 / 16) < 1.2
    assert fingerprints(documents([])).count() == 0


def test_empty_sketches_are_alike_only_to_each_other(spark):
    row = spark.range(1).select(*(containment(sketch(F.lit(a)), sketch(F.lit(b))) for a, b in (("", ""), ("", "x"), ("x", ""), ("x", "x"), ("x", LONG)))).first()
    assert tuple(row) == (1, 0, 0, 1, 0)
